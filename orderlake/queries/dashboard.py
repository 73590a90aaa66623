"""Queries for the dashboard's KPI cards and charts."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.gold import ORDER_SKETCHES
from orderlake.plans import dashboard, sketches
from orderlake.plans.kpis import totals
from orderlake.queries.inputs import (
    read_cleaned_columns,
    build_dimension,
    read_order_lines,
    build_order_lines,
    create_scratch_lake,
    read_raw,
)
from orderlake.schemas import SUPPLIER


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: order count, total cost, average delivery delay and quality issues per 100 orders."""
    bronze = read_raw(spark, data_dir)
    return dashboard.executive_overview(build_order_lines(bronze), orders=bronze)


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders. Ids are never cleaned, so this reads a single raw column."""
    return read_raw(spark, data_dir).agg(*totals("total_orders"))


def kpi_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total procurement and shipping cost."""
    return executive_overview(spark, data_dir).select("total_cost")


def kpi_avg_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delivery delay in days, ignoring nulls."""
    return executive_overview(spark, data_dir).select("avg_delivery_delay_days")


def kpi_quality_issue_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows with a quality issue per 100 orders."""
    return executive_overview(spark, data_dir).select("quality_issue_pct")


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the cost of goods received."""
    return dashboard.spend_by_category(read_order_lines(spark, data_dir, "category"))


def orders_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by order count."""
    bronze = read_raw(spark, data_dir)
    return dashboard.orders_by_supplier(
        bronze.select("supplier_id", "order_id"), build_dimension(bronze, SUPPLIER)
    )


def issues_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by the number of rows with a quality issue."""
    bronze = read_raw(spark, data_dir)
    return dashboard.issues_by_supplier(
        build_order_lines(bronze, "supplier_id"), build_dimension(bronze, SUPPLIER)
    )


def procurement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly procurement cost in chronological order."""
    return dashboard.procurement_trend(read_order_lines(spark, data_dir))


def ordered_vs_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quantities ordered and received by month, category, warehouse and supplier."""
    return dashboard.ordered_vs_received(
        read_order_lines(spark, data_dir, *dashboard.CHART_DIMENSIONS)
    )


def delay_by_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transport modes by average delivery delay."""
    return dashboard.delay_by_transport(
        read_order_lines(spark, data_dir, "transport_mode")
    )


def defect_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by defect rate."""
    return dashboard.defect_rate_by_category(
        read_order_lines(spark, data_dir, "category")
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders in each status."""
    return dashboard.status_distribution(
        read_cleaned_columns(spark, data_dir, "order_id", "order_status")
    )


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for every combination of the year, category, warehouse and transport filters."""
    return dashboard.dashboard_slices(
        read_order_lines(spark, data_dir, "order_id", *dashboard.FILTER_COLUMNS)
    )


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per warehouse and month, then estimate distinct orders and products at every aggregation level."""
    fact = read_order_lines(spark, data_dir, "order_id", "product_id", "warehouse_id")
    return sketches.approx_order_counts(
        create_scratch_lake(spark).write(ORDER_SKETCHES, sketches.order_sketches(fact))
    )
