"""Individual data cleaning steps. All are narrow transformations except deduplication and the table lookup."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_date
from orderlake.functions.text import WHITESPACE, replace_values, standardize
from orderlake.functions.tuning import on_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.parallel import deal_out, estimate_task_count
from orderlake.rules import DATE_FORMATS
from orderlake.schemas import TIMESTAMP, TEXT

BROADCAST_BYTES = 8 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 64


def normalize_headers(frame: DataFrame) -> DataFrame:
    """Normalize column names like sheet headers: trim, lowercase and replace each space with an underscore."""
    names = [name.strip(WHITESPACE).lower().replace(" ", "_") for name in frame.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns are named {', '.join(duplicates)}")
    return frame.toDF(*names)


def standardize_text(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and title-case ``columns``, preserving nulls and empty strings."""
    return frame.withColumns(
        {column: on_columns(standardize, column) for column in columns}
    )


def map_values(
    frame: DataFrame, spellings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace exact matches using a ``{column: {variant: replacement}}`` mapping."""
    return frame.withColumns(
        {
            column: replace_values(F.col(column), mapping)
            for column, mapping in spellings.items()
        }
    )


def map_values_from_table(
    frame: DataFrame, spellings: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Replace exact matches using a lookup table with one ``canonical_text`` per ``field_name`` and ``variant_text``.

    Only columns with lookup entries are joined. Each uses a broadcast join if the estimated size of its entries is at
    most ``broadcast_bytes``, and a sort-merge join otherwise.
    """
    spellings = settle(spellings.filter(F.col("field_name").isin(frame.columns)))
    entry_bytes = (
        F.octet_length("variant_text")
        + F.octet_length("canonical_text")
        + _ENTRY_OVERHEAD_BYTES
    )
    for column, size in sorted(
        spellings.groupBy("field_name").agg(F.sum(entry_bytes)).collect()
    ):
        lookup = spellings.filter(F.col("field_name") == column).select(
            "variant_text", "canonical_text"
        )
        lookup = lookup.hint("broadcast" if size <= broadcast_bytes else "merge")
        frame = (
            frame.join(lookup, F.col(column) == F.col("variant_text"), "left")
            .withColumn(column, F.coalesce("canonical_text", column))
            .drop("variant_text", "canonical_text")
        )
    return frame


def coerce_dates(
    frame: DataFrame, columns: Iterable[str], layouts: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Convert ``columns`` to timestamps, parsing strings and casting other types. Unparseable strings become null."""

    def to_timestamp(column: str) -> Column:
        if frame.schema[column].dataType == TEXT:
            return on_columns(parse_date, column, layouts=tuple(layouts))
        return F.col(column).cast(TIMESTAMP)

    return frame.withColumns({column: to_timestamp(column) for column in columns})


def fill_defaults(frame: DataFrame, defaults: Mapping[str, str | int]) -> DataFrame:
    """Fill nulls with per-column defaults, preserving column types."""
    return frame.fillna(dict(defaults)) if defaults else frame


def drop_duplicate_rows(frame: DataFrame, period: Column | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. Large inputs are repartitioned first to limit memory per task.

    ``period`` is a short, non-null string expression, such as a month. If given, the same shuffle also clusters rows
    by period, so a write partitioned by period needs no further shuffle.
    """
    if period is not None:
        return _deduplicate_by_period(frame, period)
    return deal_out(frame, frame.columns).distinct()


def _deduplicate_by_period(frame: DataFrame, period: Column) -> DataFrame:
    """Deduplicate in evenly sized partitions ordered by period. A large period spans multiple partitions."""
    counts = dict(sorted(frame.groupBy(period).count().collect()))
    if not counts:
        return frame
    offsets = dict(zip(counts, accumulate(counts.values(), initial=0)))

    def lookup(values_by_period: Mapping[str, int]) -> Column:
        entries = ",".join(f"{key}:{value}" for key, value in values_by_period.items())
        return F.str_to_map(F.lit(entries)).cast("map<string, bigint>")[period]

    num_tasks = estimate_task_count(frame)
    position = lookup(offsets) + F.pmod(F.xxhash64("*"), lookup(counts))
    with_task_id = frame.withColumn(
        "_task", (position * num_tasks / sum(counts.values())).cast("int")
    )
    return with_task_id.repartitionById(num_tasks, "_task").distinct().drop("_task")


def drop_null_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    for column in columns:
        frame = frame.filter(F.col(column).isNotNull())
    return frame
