"""Table-level data quality checks. Audits return a DataFrame; gates raise ``QualityGateError`` to block publishing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import total
from orderlake.functions.shapes import explode_rows
from orderlake.operators.joins import join_on


class QualityGateError(ValueError):
    """Raised when data fails a quality gate and must not be published."""


def require_columns(
    frame: DataFrame, required_columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise ``QualityGateError`` listing any missing columns. Checks the schema without reading data."""
    present = set(frame.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise QualityGateError(f"{table_name} lacks the columns {', '.join(missing)}")


def null_count_exprs(columns: Iterable[str]) -> list[Column]:
    """Build ``null_<column>`` count expressions that can be combined with other aggregates in one pass."""
    return [
        F.count_if(F.col(column).isNull()).alias(f"null_{column}") for column in columns
    ]


def null_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, in the given order, with its null count in ``null_rows``."""
    counts = explode_rows(
        {"field_name": F.lit(column), "null_rows": F.col(f"null_{column}")}
        for column in columns
    )
    return frame.agg(*null_count_exprs(columns)).select(counts)


def require_not_null(frame: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``QualityGateError`` for the first of ``columns`` that contains a null."""
    for column, null_count in zip(
        columns, frame.agg(*null_count_exprs(columns)).first()
    ):
        if null_count:
            raise QualityGateError(f"{column} is null on {null_count} row(s)")


def _count_rows_per_key(frame: DataFrame, key: str) -> DataFrame:
    return frame.groupBy(key).agg(F.count("*").alias("row_count"))


def repeated_keys(frame: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of ``key`` with their row counts. Multiple nulls count as duplicates."""
    return _count_rows_per_key(frame, key).filter(F.col("row_count") > 1)


def key_report(frame: DataFrame, key: str) -> DataFrame:
    """Return a single row with the counts of rows, distinct keys and duplicate keys."""
    return _count_rows_per_key(frame, key).agg(
        total("row_count").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("row_count") > 1).alias("repeated_keys"),
    )


def require_unique(frame: DataFrame, key: str) -> None:
    """Raise ``QualityGateError`` if ``key`` has duplicate values."""
    duplicate_count, example = (
        repeated_keys(frame, key).agg(F.count("*"), F.min(key)).first()
    )
    if duplicate_count:
        raise QualityGateError(
            f"{key} is not unique: {duplicate_count} value(s) repeat, such as {example!r}"
        )


def duplicate_row_count(
    row_count: Column, distinct_count: Column, null_count: Column
) -> Column:
    """Count the rows beyond the first for each key, treating null as a single key."""
    return row_count - distinct_count - (null_count > 0).cast("long")


def grain_report(frame: DataFrame, key: str) -> DataFrame:
    """Return a single row with the counts of rows, distinct non-null keys and duplicate rows (``repeat_rows``)."""
    row_count = F.count("*")
    key_count = F.count_distinct(key)
    duplicate_count = duplicate_row_count(
        row_count, key_count, F.count_if(F.isnull(key))
    )
    return frame.agg(
        row_count.alias("row_count"),
        key_count.alias("unique_keys"),
        duplicate_count.alias("repeat_rows"),
    )


def find_orphan_rows(
    frame: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose foreign key is non-null but has no match in ``dimension``."""
    return join_on(
        frame.dropna(subset=list(keys)),
        dimension.select(*keys).distinct(),
        keys,
        "left_anti",
    )
