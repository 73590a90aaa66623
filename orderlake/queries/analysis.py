"""Analytical queries on spend, delivery, quality and supplier master data."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import delivery, quality, spend, suppliers
from orderlake.plans.silver import standardize_orders
from orderlake.queries.inputs import (
    read_cleaned_columns,
    read_history_and_updates,
    read_order_lines,
)


def spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date spend per category, with month-over-month and year-over-year growth."""
    return spend.spend_growth(read_order_lines(spark, data_dir, "category"))


def top_suppliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by spend for each category and year."""
    return spend.top_suppliers_by_category(
        read_order_lines(spark, data_dir, "order_id", "supplier_id", "category")
    )


def supplier_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend and assign ABC classes based on cumulative share."""
    return spend.supplier_spend_concentration(
        read_order_lines(spark, data_dir, "supplier_id")
    )


def unit_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unit cost change for each supplier and product."""
    return spend.unit_cost_changes(
        read_cleaned_columns(
            spark, data_dir, "supplier_id", "product_id", "order_date", "unit_cost"
        )
    )


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit costs that pass validation but are outliers for the product, such as misplaced decimal points."""
    return spend.unit_cost_outliers(
        read_order_lines(spark, data_dir, "order_id", "supplier_id", "product_id")
    )


def supplier_on_time_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's order-level on-time in-full (OTIF) rate."""
    columns = (
        "expected_delivery",
        "actual_delivery",
        "quantity_ordered",
        "quantity_received",
    )
    return delivery.supplier_on_time_in_full(
        read_cleaned_columns(spark, data_dir, "supplier_id", "order_id", *columns)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of open and overdue order lines per warehouse and calendar day."""
    return delivery.open_order_backlog(
        read_order_lines(spark, data_dir, "warehouse_id", "order_status")
    )


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on each route and transport mode by lateness, typical lead time and shipping cost per unit."""
    return delivery.lane_performance(
        read_order_lines(spark, data_dir, *delivery.LANE_COLUMNS)
    )


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail lead times per transport mode, overall and by supplier."""
    return delivery.lead_time_percentiles(
        read_order_lines(spark, data_dir, "transport_mode", "supplier_id")
    )


def supplier_rolling_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's quality issue and delay metrics over a trailing 90-day window."""
    return quality.supplier_rolling_quality(
        read_order_lines(spark, data_dir, "supplier_id")
    )


def quality_issue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of supplier, category, warehouse, mode, carrier and priority with high issue rates."""
    return quality.quality_issue_patterns(
        read_order_lines(spark, data_dir, *quality.SEGMENT_COLUMNS)
    )


def supplier_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate supplier names as candidates for the alias table."""
    return suppliers.supplier_alias_candidates(
        read_history_and_updates(spark, data_dir)
    )


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids that are transitively linked by shared names, and report each group's spend."""
    supplier_names = (
        read_history_and_updates(spark, data_dir)
        .select("supplier_id", "supplier_name")
        .distinct()
    )
    return suppliers.supplier_identity_groups(
        standardize_orders(supplier_names),
        read_order_lines(spark, data_dir, "supplier_id"),
    )
