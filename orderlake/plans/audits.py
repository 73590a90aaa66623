"""Star schema audits: grain, key integrity and reconciliation between layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key
from orderlake.functions.numbers import sum_money, total
from orderlake.functions.shapes import unpivot_columns, explode_rows, alias_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.gates import (
    null_count_exprs,
    find_orphan_rows,
    duplicate_row_count,
)
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.parallel import deal_out
from orderlake.plans.kpis import totals
from orderlake.plans.star import (
    DIMENSION_KEY_BY_TABLE,
    MEMBER_COLUMNS,
    dimension_members,
)
from orderlake.schemas import DIMENSION_KEYS, DIMENSIONS, MONEY, Dimension

_CONTROL_SUMS = (
    "total_quantity_ordered",
    "total_quantity_received",
    "total_procurement_cost",
    "total_shipping_cost",
    "total_cost",
    "total_defects",
)


def _control_aggregates() -> list[Column]:
    return [
        *totals(*_CONTROL_SUMS),
        F.count_if("has_quality_issue").alias("quality_issue_rows"),
    ]


def control_totals(fact: DataFrame) -> DataFrame:
    """Return one row of control totals that every breakdown of the fact table must reconcile to."""
    return fact.agg(*_control_aggregates())


def fact_audit(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Return one row of grain checks, null key counts and control totals. See ``aggregate_totals`` for ``orders``."""
    keys = (*DIMENSION_KEYS, "order_date", "date_id")
    fact_totals = fact.agg(
        *totals("fact_rows"), *null_count_exprs(keys), *_control_aggregates()
    )
    order_counts = (fact if orders is None else orders).agg(
        *totals("total_orders"), *null_count_exprs(["order_id"])
    )
    combined = union_all([fact_totals, order_counts])
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns]).select(
        "fact_rows",
        F.col("total_orders").alias("unique_order_ids"),
        duplicate_row_count(
            F.col("fact_rows"), F.col("total_orders"), F.col("null_order_id")
        ).alias("duplicate_order_ids"),
        *[f"null_{key}" for key in keys],
        *_CONTROL_SUMS,
        "quality_issue_rows",
    )


def update_audit(audit: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Update a ``fact_audit`` after whole orders are replaced. All of its metrics are additive across orders."""
    negated_audit = fact_audit(removed).withColumns(
        {name: -F.col(name) for name in audit.columns}
    )
    return union_all([audit, negated_audit, fact_audit(added)]).agg(
        *[F.sum(name).alias(name) for name in audit.columns]
    )


def table_sizes(
    tables: Mapping[str, DataFrame], groups: DataFrame | None = None
) -> DataFrame:
    """Return each table's ``row_count`` and summed ``total_cost`` (null if the table has no such column).

    With ``groups``, report per row of that DataFrame, with zeros for groups that are missing from a table.
    """
    if groups is None:
        groups = (
            next(iter(tables.values())).sparkSession.range(1, numPartitions=1).select()
        )
    group_columns = groups.columns
    tables_with_cost = [
        name for name, table in tables.items() if "total_cost" in table.columns
    ]
    row_marker = F.lit(True).alias("counted")
    cost = F.col("total_cost")
    null_cost = F.lit(None).cast(MONEY)
    placeholders = groups.select(
        *group_columns, F.explode(F.lit(list(tables))).alias("table_name")
    )
    labelled_tables = [
        table.select(
            *group_columns,
            row_marker,
            *alias_columns(
                {
                    "table_name": F.lit(name),
                    "cost": cost if name in tables_with_cost else null_cost,
                }
            ),
        )
        for name, table in tables.items()
    ]
    agg_exprs = {
        "row_count": F.count("counted"),
        "total_cost": F.when(
            F.col("table_name").isin(tables_with_cost), sum_money("cost")
        ),
    }
    return (
        union_all([*labelled_tables, placeholders])
        .groupBy(*group_columns, "table_name")
        .agg(*alias_columns(agg_exprs))
    )


def repeated_order_ids(fact: DataFrame) -> DataFrame:
    """Summarize orders with multiple rows. Rows that repeat a product may be duplicates; others are ordinary lines."""

    def when_field(field: str, column: str) -> Column:
        return F.when(F.col("field") == field, F.col(column))

    # Multiple ``count_distinct`` calls in one aggregation would add another shuffle, with unbounded task sizes.
    distinct_count_fields = {
        "products": "product_id",
        "suppliers": "supplier_id",
        "order_days": "date_id",
    }
    return (
        deal_out(drop_null_rows(fact, "order_id"), ["order_id"])
        .select(
            "order_id",
            unpivot_columns(distinct_count_fields.values(), "field", "value"),
            "total_cost",
        )
        .groupBy("order_id", "field", "value")
        .agg(*totals("fact_rows", "total_cost"))
        .groupBy("order_id")
        .agg(
            total(when_field("product_id", "fact_rows")).alias("row_count"),
            *[
                F.count(when_field(field, "value")).alias(name)
                for name, field in distinct_count_fields.items()
            ],
            total(
                F.when(F.isnotnull("value"), when_field("product_id", "fact_rows") - 1)
            ).alias("repeated_product_rows"),
            sum_money(when_field("product_id", "total_cost")).alias("total_cost"),
        )
        .filter(F.col("row_count") > 1)
    )


def dimension_conflicts(silver: DataFrame) -> DataFrame:
    """Find dimension keys with conflicting attributes. Return one row per attribute set, with its row count."""
    keys = ["dimension", "key_value"]
    members = settle(
        dimension_members(silver)
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    conflicts = (
        members.groupBy(*keys)
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    return join_on(members, conflicts, keys)


def orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys missing from their dimension. The fact is pre-aggregated by key to avoid join skew."""

    def labelled_key_exprs(table: str) -> dict[str, Column]:
        return {
            "dimension": F.lit(table),
            "key_value": F.col(DIMENSION_KEY_BY_TABLE[table]).cast("string"),
        }

    fact_keys = (
        fact.select(explode_rows(map(labelled_key_exprs, dimensions)), "total_cost")
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("row_count"), *totals("total_cost"))
    )
    dimension_keys = union_all(
        dimension.select(*alias_columns(labelled_key_exprs(table)))
        for table, dimension in dimensions.items()
    )
    return find_orphan_rows(fact_keys, dimension_keys, ["dimension", "key_value"])


def count_unmatched_rows(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Count the fact rows with no match in each dimension. Null ids count as unmatched, but null dates do not."""
    null_key_counts = fact.agg(*null_count_exprs(DIMENSION_KEYS)).select(
        explode_rows(
            {"dimension": F.lit(dim.table), "row_count": F.col(f"null_{dim.key}")}
            for dim in DIMENSIONS
        )
    )
    counts = (
        union_all([orphan_keys(fact, dimensions), null_key_counts])
        .groupBy("dimension")
        .sum("row_count")
    )
    return dict.fromkeys(dimensions, 0) | dict(counts.collect())


def dimension_lookups(
    dimensions: Mapping[str, DataFrame],
) -> dict[str, list[DataFrame]]:
    """Build lookups of each dimension's distinct keys and distinct rows, computed once for reuse across checks."""

    def build_lookups(dimension: Dimension) -> list[DataFrame]:
        dimension_df = dimensions[dimension.table]
        columns_by_flag = {"_known": [dimension.key], "_alike": dimension.columns}
        return [
            settle(dimension_df.select(*columns, F.lit(True).alias(flag)).distinct())
            for flag, columns in columns_by_flag.items()
        ]

    return {dimension.table: build_lookups(dimension) for dimension in DIMENSIONS}


def check_against_dimensions(
    orders: DataFrame, lookups: Mapping[str, Sequence[DataFrame]]
) -> DataFrame:
    """Add ``supplier_check``, ``product_check`` and ``warehouse_check`` to cleaned rows, using ``dimension_lookups``.

    Each is ``missing`` if the key is null, ``unknown`` if the key is not in the dimension, ``mismatch`` if the key
    exists only with different attributes, and ``ok`` otherwise.
    """
    for dimension in DIMENSIONS:
        for lookup in lookups[dimension.table]:
            orders = join_on(orders, lookup, lookup.columns[:-1], "left")
        check_status = (
            F.when(F.isnull(dimension.key), "missing")
            .when(F.isnull("_known"), "unknown")
            .when(F.isnull("_alike"), "mismatch")
            .otherwise("ok")
        )
        orders = orders.withColumn(f"{dimension.entity}_check", check_status).drop(
            "_known", "_alike"
        )
    return orders


def layer_reconciliation(silver: DataFrame) -> DataFrame:
    """Reconcile Bronze and fact row counts per order month, and explain the gap between the three cost totals.

    ``silver`` comes from ``narrow_silver``, which records each row's Bronze row count in ``copies``. Undated rows are
    grouped under a null month, which the monthly table omits. A row with a null ``procurement_cost`` contributes its
    shipping cost to ``total_shipping_cost`` but not to ``total_cost``.
    """
    is_cost_missing = F.isnull("procurement_cost")
    return silver.groupBy(month_key(F.col("order_date")).alias("order_month")).agg(
        F.sum("copies").alias("bronze_rows"),
        F.sum(F.col("copies") - 1).alias("removed_rows"),
        *totals("fact_rows", "total_procurement_cost", "total_shipping_cost"),
        F.count_if(is_cost_missing).alias("uncosted_rows"),
        sum_money(F.when(is_cost_missing, F.col("shipping_cost"))).alias(
            "uncosted_shipping"
        ),
        *totals("total_cost"),
    )
