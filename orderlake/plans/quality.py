"""Break down quality issues by rule, over time, and by segment."""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import to_calendar_date, month_key
from orderlake.functions.numbers import sum_money, ratio, total
from orderlake.functions.shapes import alias_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.plans.kpis import measure, totals
from orderlake.schemas import RULE_COLUMNS

SEGMENT_COLUMNS = (
    "supplier_id",
    "category",
    "warehouse_id",
    "transport_mode",
    "carrier",
    "priority",
)


def quality_rule_summary(silver: DataFrame) -> DataFrame:
    """Summarize each rule by month: rows flagged, rows flagged by that rule only, and the cost of flagged rows.

    Rows are pre-aggregated by flag combination, so the ten-column unpivot handles only a few hundred rows per month.
    """
    row_count = F.col("fact_rows")
    flagged = F.col("flagged")
    flagged_rows = total(F.when(flagged, row_count))
    return (
        silver.groupBy(
            month_key(F.col("order_date")).alias("order_month"), *RULE_COLUMNS
        )
        .agg(*totals("fact_rows", "total_cost"))
        .withColumn("flags", sum(F.col(rule).cast("int") for rule in RULE_COLUMNS))
        .unpivot(
            ["order_month", "fact_rows", "total_cost", "flags"],
            RULE_COLUMNS,
            "rule_name",
            "flagged",
        )
        .groupBy("order_month", "rule_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            flagged_rows.alias("flagged_rows"),
            total(F.when(flagged & (F.col("flags") == 1), row_count)).alias(
                "sole_rows"
            ),
            ratio(flagged_rows, F.sum(row_count)).alias("flagged_share"),
            sum_money(F.when(flagged, F.col("total_cost"))).alias("flagged_cost"),
        )
    )


def supplier_rolling_quality(fact: DataFrame, days: int = 90) -> DataFrame:
    """Compute each supplier's issue rate and average delay over the trailing ``days``, for each day with an order.

    The window runs over daily aggregates, so even the largest supplier has at most one row per calendar day.
    """
    sum_columns = ("fact_rows", "quality_issue_orders", "delay_days", "delay_rows")
    rolling_window = (
        Window.partitionBy("supplier_id")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        drop_null_rows(fact, "supplier_id", "order_date")
        .groupBy(
            "supplier_id", to_calendar_date(F.col("order_date")).alias("order_day")
        )
        .agg(*totals(*sum_columns))
        .withColumns({name: F.sum(name).over(rolling_window) for name in sum_columns})
        .select(
            "supplier_id",
            "order_day",
            F.col("fact_rows").alias("period_rows"),
            F.col("quality_issue_orders").alias("issue_rows"),
            ratio(F.col("quality_issue_orders"), F.col("fact_rows")).alias(
                "issue_share"
            ),
            measure("avg_delivery_delay_days"),
        )
    )


def quality_issue_patterns(
    silver: DataFrame,
    min_rows: int = 30,
    min_share: Fraction = Fraction("0.002"),
    min_lift: Fraction = Fraction("1.25"),
    max_size: int = 3,
) -> DataFrame:
    """Find frequent value combinations across up to ``max_size`` ``SEGMENT_COLUMNS`` with an elevated issue rate.

    A combination cannot be more frequent than any of its values, so infrequent values are set to null before rows are
    expanded into grouping sets. Only frequent values are collected to the driver: at most ``1 / min_share`` per column.
    """
    count_aggs = [
        total("row_count").alias("row_count"),
        total("issue_rows").alias("issue_rows"),
    ]
    segment_counts = settle(
        silver.groupBy(*SEGMENT_COLUMNS).agg(
            F.count("*").alias("row_count"),
            F.count_if("has_quality_issue").alias("issue_rows"),
        )
    )
    total_rows, total_issues = segment_counts.agg(*count_aggs).first()
    is_frequent = F.col("row_count") >= max(min_rows, math.ceil(min_share * total_rows))
    values = segment_counts.unpivot(
        ["row_count", "issue_rows"], SEGMENT_COLUMNS, "column", "value"
    )
    frequent_counts = (
        values.groupBy("column", "value").agg(*count_aggs).filter(is_frequent)
    )
    frequent_values = dict(
        frequent_counts.groupBy("column").agg(F.collect_list("value")).collect()
    )
    pruned = {
        name: F.when(F.col(name).isin(frequent_values.get(name, [])), F.col(name))
        for name in SEGMENT_COLUMNS
    }

    grouping_sets = [
        list(subset)
        for size in range(1, max_size + 1)
        for subset in combinations(SEGMENT_COLUMNS, size)
    ]
    null_count = sum(F.isnull(column).cast("int") for column in SEGMENT_COLUMNS)
    observed = F.col("issue_rows").cast("decimal(38,0)") * total_rows
    expected = F.col("row_count").cast("decimal(38,0)") * total_issues
    return (
        segment_counts.groupBy(*alias_columns(pruned))
        .agg(*count_aggs)
        .groupingSets(grouping_sets, *SEGMENT_COLUMNS)
        .agg(*count_aggs, F.bit_count(F.grouping_id()).alias("left_open"))
        .filter(
            (null_count == F.col("left_open")) & is_frequent & (F.col("issue_rows") > 0)
        )
        .filter(observed * min_lift.denominator >= expected * min_lift.numerator)
        .select(
            *SEGMENT_COLUMNS,
            "row_count",
            "issue_rows",
            ratio(observed, expected).alias("lift")
        )
    )
