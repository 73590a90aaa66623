"""Point-in-time history: SCD Type 2 versions of dimension members, and monthly metrics as of each upload day.

Warehouse ids are hot keys that appear in nearly every sheet. To limit skew, no window here spans all sheets for a key:
rows are first reduced within each upload day, and only the daily results are combined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import to_calendar_date
from orderlake.functions.numbers import sum_money, total
from orderlake.functions.shapes import explode_rows
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.versions import latest_per_key
from orderlake.plans.kpis import with_order_month
from orderlake.plans.star import MEMBER_COLUMNS
from orderlake.plans.updates import (
    MEMBER_ATTRIBUTES,
    MEMBER_KEY,
    ORDER_VERSION_KEY,
    VERSION_COLUMNS,
    build_version_lines,
    latest_order_versions,
)
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import DIMENSION_KEYS, DIMENSIONS

_COUNT_COLUMNS = ("row_count", "total_orders", "quality_issue_orders")


def member_versions(member_records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from one record per key and source, with a row per period of unchanged attributes."""

    def filter_changed_rows(df: DataFrame, window: Window) -> DataFrame:
        attributes = F.struct(*MEMBER_ATTRIBUTES)
        return df.withColumn(
            "same", attributes.eqNullSafe(F.lag(attributes).over(window))
        ).filter(~F.col("same"))

    intraday_window = Window.partitionBy(
        *MEMBER_KEY, to_calendar_date(F.col("uploaded_at"))
    ).orderBy(*VERSION_COLUMNS)
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy(*VERSION_COLUMNS)
    return filter_changed_rows(
        filter_changed_rows(member_records, intraday_window), member_window
    ).select(
        *MEMBER_KEY,
        F.row_number().over(member_window).cast("long").alias("version"),
        *MEMBER_ATTRIBUTES,
        "upload_id",
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(member_window).alias("valid_to"),
        F.lead("dimension").over(member_window).isNull().alias("is_current"),
    )


def merged_lines(
    silver: DataFrame, updates: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Return each line's dimension keys, cost and source sheet version after merging the updates into Silver."""
    latest_versions = settle(latest_order_versions(updates))
    unchanged_lines = join_on(
        silver, latest_versions.select("order_id"), ["order_id"], "left_anti"
    )
    columns = [*DIMENSION_KEYS, "total_cost"]
    return union_all(
        [
            build_version_lines(updates, latest_versions, rules).select(
                *columns, *VERSION_COLUMNS
            ),
            unchanged_lines.select(*columns),
        ]
    )


def with_usage(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Add to each ``member_versions`` row the count and cost of ``merged_lines`` uploaded in its validity period."""
    member_keys = explode_rows(
        dict(zip(MEMBER_COLUMNS, (F.lit(dim.table), F.col(dim.key))))
        for dim in DIMENSIONS
    )
    usage = drop_null_rows(
        lines.select(member_keys, *VERSION_COLUMNS, "total_cost"), "key_value"
    ).groupBy(*MEMBER_KEY, *VERSION_COLUMNS)
    usage = usage.agg(
        F.count("*").alias("row_count"), sum_money("total_cost").alias("total_cost")
    )
    version_starts = versions.select(
        *MEMBER_KEY, F.col("valid_from").alias("uploaded_at"), "upload_id", "version"
    )
    events = settle(
        union_all([usage, version_starts]).withColumn(
            "day", to_calendar_date(F.col("uploaded_at"))
        )
    )

    member_day_keys = [*MEMBER_KEY, "day"]
    prior_days_window = (
        Window.partitionBy(*MEMBER_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_versions = events.groupBy(*member_day_keys).agg(
        F.max(F.max("version")).over(prior_days_window).alias("at_dawn")
    )
    intraday_version = F.max("version").over(
        Window.partitionBy(*member_day_keys).orderBy(*VERSION_COLUMNS)
    )
    usage_by_version = (
        join_on(events, day_start_versions, member_day_keys)
        .withColumn("version", F.coalesce(intraday_version, "at_dawn"))
        .groupBy(*MEMBER_KEY, "version")
        .agg(
            total("row_count").alias("row_count"),
            sum_money("total_cost").alias("total_cost"),
        )
    )
    return versions.join(usage_by_version, [*MEMBER_KEY, "version"])


def monthly_restatements(
    silver: DataFrame, updates: DataFrame, rules: Rulebook = STANDARD_RULES
) -> DataFrame:
    """Compute each order month's metrics and cumulative change in spend as of the end of each upload day.

    No daily snapshots are built. Each order version emits a positive delta on its upload day and a negative delta on
    the day it is superseded. A running sum of these deltas gives the metrics for every day.
    """
    metrics = (*_COUNT_COLUMNS, "spend")
    dated_updates = updates.withColumn(
        "as_of_day", to_calendar_date(F.col("uploaded_at"))
    )
    next_upload_day = F.lead("as_of_day").over(
        Window.partitionBy("order_id").orderBy("as_of_day")
    )
    latest_per_day = latest_per_key(
        drop_null_rows(dated_updates, "order_id"),
        ["order_id", "as_of_day"],
        VERSION_COLUMNS,
    )
    validity_periods = settle(latest_per_day.withColumn("until", next_upload_day))
    first_update_days = validity_periods.groupBy("order_id").agg(
        F.min("as_of_day").alias("until")
    )
    version_totals = union_all(
        [
            join_on(
                _order_totals_by_month(
                    build_version_lines(updates, validity_periods, rules),
                    *VERSION_COLUMNS,
                ),
                validity_periods,
                ORDER_VERSION_KEY,
            ),
            join_on(
                _order_totals_by_month(silver), first_update_days, ["order_id"], "left"
            ),
        ]
    )

    def build_delta(day_column: str, sign: int) -> dict:
        signed_metrics = {
            name: F.col(name) if sign > 0 else -F.col(name) for name in metrics
        }
        return {"as_of_day": F.col(day_column), "sign": F.lit(sign), **signed_metrics}

    # Existing Silver orders form the baseline: they are added with a null ``as_of_day``, which sorts first.
    deltas = version_totals.select(
        "order_month",
        explode_rows([build_delta("as_of_day", 1), build_delta("until", -1)]),
    )
    deltas = deltas.filter((F.col("sign") > 0) | F.isnotnull("as_of_day"))
    sum_exprs = [
        *[total(name).alias(name) for name in _COUNT_COLUMNS],
        sum_money("spend").alias("spend"),
    ]
    daily_deltas = settle(deltas.groupBy("as_of_day", "order_month").agg(*sum_exprs))
    upload_days = dated_updates.agg(F.collect_set("as_of_day")).scalar()
    months = (
        daily_deltas.select("order_month").distinct().withColumn("days", upload_days)
    )
    day_month_grid = months.select(F.explode("days").alias("as_of_day"), "order_month")

    running_window = Window.partitionBy("order_month").orderBy("as_of_day")
    is_baseline = F.isnull("as_of_day")
    running_exprs = {
        **{name: F.sum(name).over(running_window) for name in metrics},
        "restated_spend": F.sum(F.when(~is_baseline, F.col("spend"))).over(
            running_window
        ),
        "was_reported": F.bool_or(is_baseline).over(running_window),
    }
    as_of_totals = (
        union_all([daily_deltas, day_month_grid])
        .groupBy("as_of_day", "order_month")
        .agg(*sum_exprs)
        .withColumns(running_exprs)
    )
    return as_of_totals.filter(
        ~is_baseline & (F.col("was_reported") | (F.col("row_count") > 0))
    ).drop("was_reported")


def _order_totals_by_month(lines: DataFrame, *version_columns: str) -> DataFrame:
    return (
        with_order_month(lines)
        .groupBy("order_id", *version_columns, "order_month")
        .agg(
            F.count("*").alias("row_count"),
            F.isnotnull("order_id").cast("long").alias("total_orders"),
            F.count_if("has_quality_issue").alias("quality_issue_orders"),
            sum_money("procurement_cost").alias("spend"),
        )
    )
