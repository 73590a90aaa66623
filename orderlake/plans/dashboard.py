"""Dashboard metrics.

``fact`` is the procurement fact table. ``lines`` is Silver after ``add_fact_columns``, used for metrics that need the
category. Reading it from the row avoids a join and prevents double counting when the product dimension has conflicts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import to_calendar_date, month_key
from orderlake.functions.numbers import sum_money, safe_ratio, total
from orderlake.functions.shapes import unpivot_columns, grouping_set_label
from orderlake.operators.calendar import calendar_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.ranking import rank_descending, rank_rows
from orderlake.plans.kpis import measure, totals, aggregate_totals

CHART_DIMENSIONS = ("order_month", "category", "warehouse_id", "supplier_id")
FILTER_COLUMNS = ("order_year", "category", "warehouse_id", "transport_mode")


def _headline_kpis() -> list[Column]:
    issue_pct = safe_ratio(
        100 * F.col("quality_issue_orders"), F.col("total_orders")
    ).alias("quality_issue_pct")
    return [
        *map(measure, ("total_orders", "total_cost", "avg_delivery_delay_days")),
        issue_pct,
    ]


def executive_overview(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Return one row with the order count, total cost, mean delay per row and quality issue rows per 100 orders.

    See ``aggregate_totals`` for ``orders``.
    """
    return aggregate_totals(fact, [], orders).select(*_headline_kpis())


def spend_by_category(lines: DataFrame, top: int | None = None) -> DataFrame:
    """Rank categories by the cost of goods received."""
    spend = lines.groupBy("category").agg(*totals("total_procurement_cost"))
    return rank_descending(spend, F.col("total_procurement_cost"), "category", top)


def orders_by_supplier(
    fact: DataFrame, dim_supplier: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank suppliers by order count."""
    return _supplier_ranking(fact, dim_supplier, "total_orders", top)


def issues_by_supplier(
    fact: DataFrame, dim_supplier: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank suppliers by the number of rows with a quality issue."""
    return _supplier_ranking(fact, dim_supplier, "quality_issue_orders", top)


def _supplier_ranking(
    fact: DataFrame, dim_supplier: DataFrame, metric: str, top: int | None
) -> DataFrame:
    """Rank suppliers, joining names one-to-one after aggregation. Ids with multiple dimension rows get a null name."""
    supplier_names = (
        drop_null_rows(dim_supplier, "supplier_id")
        .groupBy("supplier_id")
        .agg(F.when(F.count("*") == 1, F.max("supplier_name")).alias("supplier_name"))
    )
    counts = (
        fact.groupBy("supplier_id")
        .agg(*totals(metric))
        .join(supplier_names, "supplier_id", "left")
    )
    return rank_descending(
        counts.select("supplier_id", "supplier_name", metric),
        F.col(metric),
        "supplier_id",
        top,
    )


def procurement_trend(fact: DataFrame) -> DataFrame:
    """Return the procurement cost per calendar month, in chronological order."""
    monthly_totals = (
        drop_null_rows(fact, "order_date")
        .groupBy(
            F.trunc(to_calendar_date(F.col("order_date")), "month").alias("first_day")
        )
        .agg(*totals("total_procurement_cost"))
    )
    with_calendar = monthly_totals.withColumns(calendar_columns(F.col("first_day")))
    return with_calendar.select(
        "year", "quarter", "month", "month_name", "total_procurement_cost"
    ).orderBy("year", "month")


def ordered_vs_received(
    lines: DataFrame, axes: Sequence[str] = CHART_DIMENSIONS
) -> DataFrame:
    """Aggregate ordered and received quantities by each column in ``axes``, in a single pass."""
    return (
        lines.withColumn("order_month", month_key(F.col("order_date")))
        .select(
            unpivot_columns(axes, "axis", "axis_value"),
            "quantity_ordered",
            "quantity_received",
        )
        .groupBy("axis", "axis_value")
        .agg(*totals("total_quantity_ordered", "total_quantity_received"))
        .select("*", measure("fulfillment_rate"))
    )


def delay_by_transport(fact: DataFrame, top: int | None = None) -> DataFrame:
    """Rank transport modes by mean delivery delay."""
    delays = (
        fact.groupBy("transport_mode")
        .agg(*totals("delay_days", "delay_rows"))
        .select(
            "transport_mode",
            F.col("delay_rows").alias("measured_rows"),
            measure("avg_delivery_delay_days"),
        )
    )
    return rank_descending(
        delays, F.col("avg_delivery_delay_days"), "transport_mode", top
    )


def defect_rate_by_category(lines: DataFrame, top: int | None = None) -> DataFrame:
    """Rank categories by mean per-row defect rate, and include the rate weighted by quantity received."""
    weighted_rate = safe_ratio(
        F.col("total_defects"), F.col("total_quantity_received")
    ).alias("weighted_defect_rate")
    rates = (
        lines.groupBy("category")
        .agg(
            *totals(
                "fact_rows", "defect_rates", "total_defects", "total_quantity_received"
            )
        )
        .select(
            "category",
            measure("avg_defect_rate"),
            "total_defects",
            "total_quantity_received",
            weighted_rate,
        )
    )
    return rank_descending(rates, F.round("avg_defect_rate", 9), "category", top)


def status_distribution(fact: DataFrame) -> DataFrame:
    """Return the order count and share per status. An order with lines in multiple statuses counts in each."""
    counts = fact.groupBy("order_status").agg(*totals("total_orders"))
    ranked = rank_rows(
        counts,
        [F.desc("total_orders"), F.asc_nulls_last("order_status")],
        running="total_orders",
    )
    share = safe_ratio(F.col("total_orders"), F.col("grand_total")).alias("order_share")
    return ranked.select("order_status", "total_orders", share, "ranking")


def dashboard_slices(lines: DataFrame) -> DataFrame:
    """Compute the headline KPIs for all 16 grouping sets of ``FILTER_COLUMNS``, with exact order counts.

    A plain cube would shuffle every order 16 times to count it once per grouping set. Most orders fall in a single
    cube cell, so their counts are additive. Only orders that span multiple cells keep their id for a distinct count.
    """
    additive_columns = ("fact_rows", "delay_days", "delay_rows", "quality_issue_orders")
    sum_exprs = [
        sum_money("total_cost").alias("total_cost"),
        *[total(name).alias(name) for name in additive_columns],
    ]
    order_cells = settle(
        lines.withColumn("order_year", F.year("order_date"))
        .groupBy("order_id", *FILTER_COLUMNS)
        .agg(*totals("total_cost", *additive_columns))
    )
    multi_cell_orders = (
        order_cells.groupBy("order_id").count().filter(F.col("count") > 1)
    )
    is_multi_cell = F.col("count").isNotNull()
    cell_totals = (
        join_on(order_cells, multi_cell_orders, ["order_id"], "left")
        .groupBy(
            *FILTER_COLUMNS,
            F.when(is_multi_cell, F.col("order_id")).alias("spanning_order")
        )
        .agg(
            F.count(F.when(~is_multi_cell, F.col("order_id"))).alias("whole_orders"),
            *sum_exprs
        )
    )
    order_count = total("whole_orders") + F.count_distinct("spanning_order")
    # A cube over empty input has no grand total row, so add a zero-count placeholder and filter out its other groups.
    placeholder = lines.sparkSession.range(1, numPartitions=1).toDF("fact_rows")
    return (
        union_all([cell_totals, placeholder])
        .cube(*FILTER_COLUMNS)
        .agg(
            grouping_set_label(FILTER_COLUMNS).alias("grouped_by"),
            order_count.alias("total_orders"),
            *sum_exprs
        )
        .filter((F.col("fact_rows") > 0) | (F.col("grouped_by") == "all"))
        .select("grouped_by", *FILTER_COLUMNS, *_headline_kpis())
    )
