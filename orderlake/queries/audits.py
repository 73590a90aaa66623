"""Data quality queries: cleaning impact, quality gate violations and reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import gates
from orderlake.operators.joins import union_all
from orderlake.plans import audits, profiling, quality
from orderlake.plans.star import (
    DIM_DATE,
    DIMENSION_COLUMNS,
    date_dimension,
    key_gate_report,
)
from orderlake.queries.inputs import (
    UPDATES,
    read_cleaned_columns,
    build_dimension,
    read_history_and_updates,
    read_order_lines,
    build_order_lines,
    read_raw,
)
from orderlake.schemas import DATE_COLUMNS, DIMENSION_KEYS, DIMENSIONS, ORDER_COLUMNS
from orderlake.sources.tables import repartition_small_scan


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicate rows the Silver job removes, and how many of them match only after cleaning."""
    return profiling.duplicate_report(repartition_small_scan(read_raw(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in each order column before and after cleaning."""
    return profiling.null_profile(repartition_small_scan(read_raw(spark, data_dir)))


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings that fail to parse and become null during cleaning."""
    return profiling.unparsed_dates(read_raw(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spelling variants of each cleaned supplier name, warehouse city and transport mode."""
    return profiling.spelling_variants(read_raw(spark, data_dir))


def upload_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload of order updates would pass the Gold key checks, with failure reasons."""
    updates = read_raw(spark, data_dir, UPDATES).select("upload_id", *ORDER_COLUMNS)
    return key_gate_report(
        build_order_lines(updates, *DIMENSION_COLUMNS), ["upload_id"]
    )


def not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per dimension key across the history and updates. These would block the fact table load."""
    return gates.null_counts(
        build_order_lines(read_history_and_updates(spark, data_dir), *DIMENSION_KEYS),
        DIMENSION_KEYS,
    )


def unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per duplicate dimension key across the history and updates. These would block the dimension load."""
    bronze = read_history_and_updates(spark, data_dir)
    return union_all(
        gates.repeated_keys(build_dimension(bronze, dimension), dimension.key).select(
            F.lit(dimension.table).alias("dimension"),
            F.col(dimension.key).alias("key_value"),
            "row_count",
        )
        for dimension in DIMENSIONS
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting attribute values per dimension key across the history and updates."""
    return audits.dimension_conflicts(
        build_order_lines(read_history_and_updates(spark, data_dir), *DIMENSION_COLUMNS)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the order updates that are missing from the dimensions built from the history."""
    history = read_raw(spark, data_dir)
    dimensions = {
        dimension.table: build_dimension(history, dimension) for dimension in DIMENSIONS
    }
    dimensions[DIM_DATE] = date_dimension(
        read_cleaned_columns(spark, data_dir, *DATE_COLUMNS)
    )
    updates = read_raw(spark, data_dir, UPDATES).select(*ORDER_COLUMNS)
    return audits.orphan_keys(build_order_lines(updates, *DIMENSION_KEYS), dimensions)


def fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fact table's grain, null keys and control totals."""
    bronze = read_raw(spark, data_dir)
    return audits.fact_audit(build_order_lines(bronze, *DIMENSION_KEYS), orders=bronze)


def grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact table's rows, distinct orders and rows in excess of one per order."""
    return gates.grain_report(read_order_lines(spark, data_dir, "order_id"), "order_id")


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals that every aggregation of the fact table must reconcile to."""
    return audits.control_totals(read_order_lines(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple fact rows, distinguishing multi-product orders from possible duplicates."""
    return audits.repeated_order_ids(
        read_order_lines(spark, data_dir, "order_id", "product_id", "supplier_id")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and cost totals from Bronze through to the fact table."""
    return audits.layer_reconciliation(read_order_lines(spark, data_dir))


def quality_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged rows and their cost by month and validation rule."""
    return quality.quality_rule_summary(read_order_lines(spark, data_dir))
