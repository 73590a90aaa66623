"""Delivery reliability and lead time metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import to_calendar_date
from orderlake.functions.numbers import ratio
from orderlake.functions.shapes import explode_rows
from orderlake.operators.calendar import fill_gaps
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.quantiles import percentiles
from orderlake.plans.kpis import totals
from orderlake.schemas import DATE_COLUMNS

CANCELLED = "Cancelled"
LANE_COLUMNS = ("supplier_country", "warehouse_city", "transport_mode", "carrier")

_BACKLOG_AMOUNTS = ("opened", "quantity", "overdue", "overdue_tomorrow")


def supplier_on_time_in_full(fact: DataFrame) -> DataFrame:
    """Compute each supplier's order-level on-time in-full (OTIF) rate.

    An order is evaluated only if all of its lines have both delivery dates and both quantities.
    """
    line_on_time = F.col("actual_delivery") <= F.col("expected_delivery")
    line_in_full = F.col("quantity_received") >= F.col("quantity_ordered")
    is_measurable = F.col("judged")
    on_time = F.col("on_time")
    in_full = F.col("in_full")
    return (
        drop_null_rows(fact, "order_id")
        .groupBy("supplier_id", "order_id")
        .agg(
            F.bool_and(line_on_time.isNotNull() & line_in_full.isNotNull()).alias(
                "judged"
            ),
            F.bool_and(line_on_time).alias("on_time"),
            F.bool_and(line_in_full).alias("in_full"),
        )
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_measurable).alias("judged_orders"),
            F.count_if(is_measurable & on_time).alias("on_time_orders"),
            F.count_if(is_measurable & in_full).alias("in_full_orders"),
            F.count_if(is_measurable & on_time & in_full).alias("otif_orders"),
        )
        .withColumn("otif_rate", ratio(F.col("otif_orders"), F.col("judged_orders")))
    )


def open_order_backlog(fact: DataFrame) -> DataFrame:
    """Compute each warehouse's backlog of open and overdue lines for every calendar day.

    A line changes the backlog only on its order, due and delivery dates. These deltas are summed per day and then
    accumulated in a running total, so the work does not grow with how long lines stay open.
    """
    daily_deltas = (
        fact.select("warehouse_id", _backlog_changes())
        .groupBy("warehouse_id", "backlog_day")
        .agg(*[F.sum(name).alias(name) for name in _BACKLOG_AMOUNTS])
    )
    running_window = Window.partitionBy("warehouse_id").orderBy("backlog_day")
    overdue_tomorrow = F.col("overdue_tomorrow")
    return fill_gaps(daily_deltas, ["warehouse_id"], "backlog_day").select(
        "warehouse_id",
        "backlog_day",
        F.sum("opened").over(running_window).alias("open_rows"),
        (
            F.sum(F.col("overdue") + overdue_tomorrow).over(running_window)
            - overdue_tomorrow
        ).alias("overdue_rows"),
        F.sum("quantity").over(running_window).alias("open_quantity"),
    )


def _backlog_changes() -> Column:
    """Explode a line into backlog deltas for its order, due and delivery dates. The deltas may be null.

    Becoming overdue is recorded on the due date as ``overdue_tomorrow``, so the date range matches the calendar's.
    """
    order_date, due_date, delivery_date = (
        to_calendar_date(F.col(column)) for column in DATE_COLUMNS
    )

    def is_undelivered_on(day: Column) -> Column:
        return day.isNotNull() & (delivery_date.isNull() | (delivery_date > day))

    def build_delta(day: Column, **amounts: Column) -> dict[str, Column]:
        return {
            "backlog_day": day,
            **{
                name: F.lit(amounts.get(name)).cast("long") for name in _BACKLOG_AMOUNTS
            },
        }

    ever_open = is_undelivered_on(order_date) & ~F.col("order_status").eqNullSafe(
        CANCELLED
    )
    ever_overdue = ever_open & is_undelivered_on(F.date_add(due_date, 1))
    opened = F.when(ever_open, 1)
    quantity = F.when(ever_open, F.col("quantity_ordered"))
    return explode_rows(
        [
            build_delta(
                order_date,
                opened=opened,
                quantity=quantity,
                overdue=F.when(ever_overdue & (due_date < order_date), 1),
            ),
            build_delta(
                due_date,
                overdue_tomorrow=F.when(ever_overdue & (due_date >= order_date), 1),
            ),
            build_delta(
                delivery_date,
                opened=-opened,
                quantity=-quantity,
                overdue=F.when(ever_overdue, -1),
            ),
        ]
    )


def lane_performance(silver: DataFrame) -> DataFrame:
    """Compute the share of late lines, median lead time and shipping cost per unit by route, mode and carrier.

    The exact median is computed from a frequency table of lead times, whose size is bounded by the calendar range.
    """
    lead_time = F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days"))
    units_received = F.sum("total_quantity_received")
    return (
        silver.groupBy(*LANE_COLUMNS, lead_time.alias("lead_time"))
        .agg(
            *totals(
                "fact_rows",
                "delay_rows",
                "total_shipping_cost",
                "total_quantity_received",
            ),
            F.count_if("is_delayed").alias("late_rows"),
        )
        .groupBy(*LANE_COLUMNS)
        .agg(
            F.sum("fact_rows").alias("row_count"),
            F.sum("delay_rows").alias("measured_rows"),
            ratio(F.sum("late_rows"), F.sum("delay_rows")).alias("late_share"),
            F.percentile("lead_time", 0.5, F.col("fact_rows")).alias(
                "median_lead_time_days"
            ),
            F.when(
                units_received > 0, ratio(F.sum("total_shipping_cost"), units_received)
            ).alias("shipping_per_unit"),
        )
    )


def lead_time_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 lead times per transport mode, both overall and per supplier."""
    grouping_sets = {
        "transport_mode": F.lit(None),
        "transport_mode,supplier_id": F.col("supplier_id"),
    }
    groups = explode_rows(
        {"grouped_by": F.lit(name), "supplier_id": supplier}
        for name, supplier in grouping_sets.items()
    )
    lead_times = fact.filter(F.col("lead_time_days") >= 0).select(
        groups, "transport_mode", "lead_time_days"
    )
    keys = ["grouped_by", "transport_mode", "supplier_id"]
    return percentiles(
        lead_times,
        keys,
        "lead_time_days",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99},
    )
