"""Queries for the Gold jobs and the nine tables they build."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.gold import (
    publish_aggregations,
    publish_dimensions,
    publish_fact,
    refresh_lake,
)
from orderlake.jobs.merge import seed_fact
from orderlake.jobs.silver import SILVER, load_silver
from orderlake.operators import calendar
from orderlake.operators.cleaning import drop_null_rows
from orderlake.plans import kpis
from orderlake.plans.silver import standardize_orders
from orderlake.plans.star import FACT, date_dimension
from orderlake.queries.inputs import (
    ORDERS,
    read_cleaned_columns,
    build_dimension,
    read_order_lines,
    build_order_lines,
    create_scratch_lake,
    raw_table_path,
    read_raw,
)
from orderlake.schemas import (
    DATE_COLUMNS,
    LINEAGE_COLUMNS,
    PRODUCT,
    SUPPLIER,
    WAREHOUSE,
)


def _lake_with_silver(spark: SparkSession, data_dir: str) -> str:
    root = create_scratch_lake(spark).root
    load_silver(spark, raw_table_path(data_dir, ORDERS), root)
    return root


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and report the row count and publish status of Silver and each Gold table."""
    return refresh_lake(
        spark, raw_table_path(data_dir, ORDERS), create_scratch_lake(spark).root
    ).report


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of Silver and each Gold table after a refresh."""
    return gold_refresh(spark, data_dir).select("table_name", "row_count")


def gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension job on the stored Silver table and report each dimension's keys and quality gate result."""
    return publish_dimensions(spark, _lake_with_silver(spark, data_dir)).report


def fact_procurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact job on the stored Silver table and return the fact rows, even if they fail the quality gate."""
    return publish_fact(spark, _lake_with_silver(spark, data_dir)).tables[FACT]


def gold_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation job on a stored fact table and report the column totals of the four KPI tables."""
    root = create_scratch_lake(spark).root
    seed_fact(spark, raw_table_path(data_dir, ORDERS), root, kpis=())
    return publish_aggregations(spark, root).report


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and read it back as the Gold jobs do: from the published directories, with the stored schema."""
    lake = create_scratch_lake(spark)
    load_silver(spark, raw_table_path(data_dir, ORDERS), lake.root)
    return lake.read(SILVER).drop(*LINEAGE_COLUMNS)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Bronze table to a scratch lake and read it back."""
    lake = create_scratch_lake(spark)
    lake.write("bronze_orders", read_raw(spark, data_dir))
    return lake.read("bronze_orders")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of supplier id, name and country, ordered by id."""
    return build_dimension(read_raw(spark, data_dir), SUPPLIER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of product id, name and category, ordered by id."""
    return build_dimension(read_raw(spark, data_dir), PRODUCT)


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of warehouse id and city, ordered by id."""
    return build_dimension(read_raw(spark, data_dir), WAREHOUSE)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest of all order, expected delivery and actual delivery dates."""
    return calendar.date_bounds(
        read_cleaned_columns(spark, data_dir, *DATE_COLUMNS), DATE_COLUMNS
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day in the date range of the order history."""
    return calendar.date_spine(date_bounds(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering every order and delivery date."""
    return date_dimension(read_cleaned_columns(spark, data_dir, *DATE_COLUMNS))


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows with a non-null order date. Only these are included in the monthly KPI table."""
    return drop_null_rows(
        read_order_lines(spark, data_dir, "order_id"), "order_date"
    ).select("order_id", "order_date", "total_cost")


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month for each Silver row with an order date."""
    return kpis.with_order_month(read_order_lines(spark, data_dir, "order_id")).select(
        "order_id", "order_date", "order_month"
    )


def _build_kpi_table(
    spark: SparkSession, data_dir: str, kpi: kpis.KpiTable
) -> DataFrame:
    """Build a KPI table. Orders are counted before deduplication, since duplicates cannot affect a distinct count."""
    bronze = read_raw(spark, data_dir)
    orders = standardize_orders(bronze.select("order_id", kpi.source))
    return kpis.kpi_table(build_order_lines(bronze, kpi.source), kpi, orders=orders)


def agg_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, spend, delivery, defect and quality metrics by supplier."""
    return _build_kpi_table(spark, data_dir, kpis.SUPPLIER_PERFORMANCE)


def agg_warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, cost, delay, defect and quality metrics by warehouse."""
    return _build_kpi_table(spark, data_dir, kpis.WAREHOUSE_PERFORMANCE)


def agg_monthly_procurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, spend, delay, defect and quality metrics by order month."""
    return _build_kpi_table(spark, data_dir, kpis.MONTHLY_PROCUREMENT)


def agg_transport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, cost, delay, lead time, defect and quality metrics by transport mode."""
    return _build_kpi_table(spark, data_dir, kpis.TRANSPORT_PERFORMANCE)


def fulfillment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's ratio of quantity received to quantity ordered."""
    metric_columns = (
        "total_quantity_ordered",
        "total_quantity_received",
        "fulfillment_rate",
    )
    return agg_supplier_performance(spark, data_dir).select(
        "supplier_id", *metric_columns
    )


def quality_issue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's ratio of rows with a quality issue to total orders."""
    metric_columns = ("total_orders", "quality_issue_orders", "quality_issue_rate")
    return agg_supplier_performance(spark, data_dir).select(
        "supplier_id", *metric_columns
    )
