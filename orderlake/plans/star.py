"""Build the star schema's four dimensions and procurement fact table, and validate their keys.

``scope`` lists the columns that identify a lake, such as the bucket, so that one plan can build multiple lakes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import date_key
from orderlake.functions.numbers import safe_ratio, total
from orderlake.functions.shapes import explode_rows, alias_columns
from orderlake.functions.tuning import built_once, on_columns
from orderlake.operators.calendar import build_calendar, date_bounds, date_spine
from orderlake.operators.gates import require_columns
from orderlake.schemas import (
    DATE_COLUMNS,
    DIMENSIONS,
    FACT_COLUMNS,
    SUPPLIER,
    TEXT,
    Dimension,
)

FACT = "fact_procurement"
DIM_DATE = "dim_date"
DIMENSION_KEY_BY_TABLE = {
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    DIM_DATE: "date_id",
}

DIMENSION_COLUMNS = tuple(
    column for dimension in DIMENSIONS for column in dimension.columns
)
PASSTHROUGH_COLUMNS = tuple(
    column for column in FACT_COLUMNS if column not in ("date_id", "defect_rate")
)

# Common schema for the three entity dimensions: table name, key, member name, and country or category if any.
MEMBER_COLUMNS = ("dimension", "key_value", "member_name", "member_detail")


def entity_dimension(
    silver: DataFrame, dimension: Dimension, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct dimension rows, sorted by key. A key with conflicting attributes keeps all its rows."""
    columns = [*scope, *dimension.columns]
    return silver.select(*columns).distinct().orderBy(*map(F.asc_nulls_last, columns))


def date_dimension(silver: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest to the latest order or delivery date."""
    return build_calendar(
        date_spine(date_bounds(silver, DATE_COLUMNS, scope), scope), scope
    )


def all_dimensions(
    silver: DataFrame, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build all four dimensions, keyed by table name."""
    require_columns(silver, (*DIMENSION_COLUMNS, *DATE_COLUMNS), "Silver")
    entities = {
        dimension.table: entity_dimension(silver, dimension, scope)
        for dimension in DIMENSIONS
    }
    return {**entities, DIM_DATE: date_dimension(silver, scope)}


def add_fact_columns(silver: DataFrame) -> DataFrame:
    """Add the order's date key and the defects per unit received."""
    return silver.withColumns(
        {
            "date_id": on_columns(date_key, "order_date"),
            "defect_rate": on_columns(safe_ratio, "defect_count", "quantity_received"),
        }
    )


def procurement_fact(silver: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per Silver row. The table uses natural keys, so no join or shuffle is needed."""
    require_columns(silver, PASSTHROUGH_COLUMNS, "Silver")
    return add_fact_columns(silver).select(*scope, *FACT_COLUMNS)


@built_once
def as_member(dimension: Dimension) -> dict[str, Column]:
    """Map a dimension's columns to the common ``MEMBER_COLUMNS`` schema."""
    values = [
        F.lit(dimension.table),
        *map(F.col, dimension.columns),
        F.lit(None).cast(TEXT),
    ]
    return dict(zip(MEMBER_COLUMNS, values))


def dimension_from_members(
    members: DataFrame, dimension: Dimension, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the members of one dimension and restore its original column names."""
    columns = [
        F.col(source).alias(target)
        for source, target in zip(MEMBER_COLUMNS[1:], dimension.columns)
    ]
    return members.filter(F.col("dimension") == dimension.table).select(
        *columns, *extra_columns
    )


def dimension_members(
    orders: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each order row into one row per entity dimension, so all three can be processed in a single pass."""
    return orders.select(*extra_columns, explode_rows(map(as_member, DIMENSIONS)))


def key_gate_report(silver: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Report null-key rows, keys with conflicting attributes, and a pass/fail result for each load in ``scope``."""
    key_counts = (
        dimension_members(silver, scope)
        .groupBy(*scope, *MEMBER_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*scope, "dimension", "key_value")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("variants"))
    )

    def is_dim(dimension: Dimension) -> Column:
        return F.col("dimension") == dimension.table

    row_count = F.col("row_count")
    nulls = {
        f"null_{dim.key}s": total(
            F.when(is_dim(dim) & F.isnull("key_value"), row_count)
        )
        for dim in DIMENSIONS
    }
    conflicts = {
        f"conflicting_{dim.entity}s": F.count_if(is_dim(dim) & (F.col("variants") > 1))
        for dim in DIMENSIONS
    }
    counts = {
        "silver_rows": total(F.when(is_dim(SUPPLIER), row_count)),
        **nulls,
        **conflicts,
    }
    first_null_key = F.coalesce(
        *[F.when(F.col(name) > 0, dim.key) for name, dim in zip(nulls, DIMENSIONS)]
    )
    return (
        key_counts.groupBy(*scope)
        .agg(*alias_columns(counts))
        .select(
            *scope,
            "silver_rows",
            *nulls,
            first_null_key.alias("first_null_key"),
            *conflicts,
        )
        .withColumn("passed", F.greatest(*nulls, *conflicts) == 0)
    )


def gate_failure_reason() -> Column:
    """Return the failure reason for a ``key_gate_report`` row, such as ``null_supplier_id``, or null if it passed."""
    conflicts = [
        F.when(F.col(f"conflicting_{dim.entity}s") > 0, f"conflicting_{dim.key}")
        for dim in DIMENSIONS
    ]
    return F.coalesce(F.concat(F.lit("null_"), F.col("first_null_key")), *conflicts)
