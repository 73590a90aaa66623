"""Queries for the Silver job and its individual steps, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.silver import SILVER, load_silver
from orderlake.operators import cleaning, lineage
from orderlake.plans import silver
from orderlake.queries.inputs import (
    ALIASES,
    ORDERS,
    read_order_lines,
    create_scratch_lake,
    raw_table_path,
    read_raw,
)
from orderlake.rules import DEFAULTS, LEGACY_RULES
from orderlake.schemas import DATE_COLUMNS, TEXT_COLUMNS
from orderlake.sources.tables import repartition_small_scan

LINE_KEY = ("order_id", "product_id")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job and return the stored table: cleaned, deduplicated rows with quality flags and costs."""
    lake = create_scratch_lake(spark)
    load_silver(spark, raw_table_path(data_dir, ORDERS), lake.root)
    return lake.read(SILVER)


def silver_orders_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver with the legacy rules, including known bugs, to validate a migration against old outputs."""
    return silver.build_silver(
        repartition_small_scan(read_raw(spark, data_dir)), LEGACY_RULES
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order rows after standardizing text and spellings, parsing dates and filling defaults."""
    return silver.clean_orders(repartition_small_scan(read_raw(spark, data_dir)))


def apply_alias_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders using the manually maintained alias table instead of the built-in spelling mappings."""
    return silver.clean_orders_with_aliases(
        repartition_small_scan(read_raw(spark, data_dir)),
        read_raw(spark, data_dir, ALIASES),
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the free-text columns of each raw row."""
    return cleaning.standardize_text(
        repartition_small_scan(
            read_raw(spark, data_dir).select(*LINE_KEY, *TEXT_COLUMNS)
        ),
        TEXT_COLUMNS,
    )


def _raw_and_cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    raw_columns = [F.col(column).alias(f"raw_{column}") for column in columns]
    return silver.standardize_orders(
        read_raw(spark, data_dir).select(*LINE_KEY, *raw_columns, *columns)
    )


def canonical_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and cleaned supplier name for each raw row."""
    return _raw_and_cleaned(spark, data_dir, "supplier_name")


def canonical_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and cleaned warehouse city for each raw row."""
    return _raw_and_cleaned(spark, data_dir, "warehouse_city")


def canonical_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and cleaned transport mode for each raw row."""
    return _raw_and_cleaned(spark, data_dir, "transport_mode")


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and parsed values of the three date columns for each raw row."""
    return _raw_and_cleaned(spark, data_dir, *DATE_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the four columns that have a default."""
    return cleaning.fill_defaults(
        read_raw(spark, data_dir).select(*LINE_KEY, *DEFAULTS), DEFAULTS
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw rows without cleaning any values."""
    return cleaning.drop_duplicate_rows(read_raw(spark, data_dir))


def _select_line_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_order_lines(spark, data_dir, *LINE_KEY, *columns).select(
        *LINE_KEY, *columns
    )


def flag_quantity_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows where the quantity received exceeds the quantity ordered."""
    return _select_line_columns(
        spark, data_dir, "quantity_ordered", "quantity_received", "quantity_issue"
    )


def flag_invalid_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows with a zero or negative unit cost."""
    return _select_line_columns(spark, data_dir, "unit_cost", "invalid_unit_cost")


def flag_invalid_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows with a negative shipping cost."""
    return _select_line_columns(
        spark, data_dir, "shipping_cost", "invalid_shipping_cost"
    )


def flag_date_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows where the actual delivery precedes the order date."""
    return _select_line_columns(
        spark, data_dir, "order_date", "actual_delivery", "date_issue"
    )


def flag_is_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows where delivery was later than expected, even by less than a day."""
    return _select_line_columns(
        spark, data_dir, "expected_delivery", "actual_delivery", "is_delayed"
    )


def flag_supplier_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows with a missing supplier name."""
    return _select_line_columns(spark, data_dir, "supplier_id", "supplier_missing")


def flag_warehouse_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows with a missing warehouse city."""
    return _select_line_columns(spark, data_dir, "warehouse_id", "warehouse_missing")


def flag_product_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows with a missing product name."""
    return _select_line_columns(spark, data_dir, "product_missing")


def flag_inspection_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows where the goods were rejected at inspection."""
    return _select_line_columns(
        spark, data_dir, "inspection_status", "inspection_failed"
    )


def flag_defect_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Silver rows where the goods were rejected but no defects were recorded."""
    return _select_line_columns(
        spark, data_dir, "inspection_status", "defect_count", "defect_mismatch"
    )


def flag_has_quality_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine quality issue flags for each Silver row, and whether any is set."""
    return _select_line_columns(
        spark, data_dir, *silver.QUALITY_ISSUES, "has_quality_issue"
    )


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current run's id and timestamp to each Silver row."""
    return lineage.stamp_lineage(_select_line_columns(spark, data_dir))


def delivery_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days from expected to actual delivery for each Silver row."""
    return _select_line_columns(
        spark, data_dir, "expected_delivery", "actual_delivery", "delivery_delay_days"
    )


def lead_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days from order to delivery for each Silver row."""
    return _select_line_columns(
        spark, data_dir, "order_date", "actual_delivery", "lead_time_days"
    )


def procurement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of goods received for each Silver row."""
    return _select_line_columns(
        spark, data_dir, "quantity_received", "unit_cost", "procurement_cost"
    )


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procurement cost plus shipping cost for each Silver row."""
    return _select_line_columns(
        spark, data_dir, "procurement_cost", "shipping_cost", "total_cost"
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension foreign key for each Silver row's order date."""
    return _select_line_columns(spark, data_dir, "order_date", "date_id")


def defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defects per unit received for each Silver row."""
    return _select_line_columns(
        spark, data_dir, "defect_count", "quantity_received", "defect_rate"
    )
