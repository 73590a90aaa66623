"""Queries that incrementally merge order updates into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.dimensions import (
    HISTORY_TABLE,
    merge_dimensions,
    merge_history,
    seed_dimensions,
    seed_history,
)
from orderlake.jobs.gold import refresh_lake
from orderlake.jobs.merge import merge_updates, refresh_incrementally, seed_fact
from orderlake.jobs.silver import SILVER, load_silver
from orderlake.plans import history, updates
from orderlake.plans.kpis import MONTHLY_PROCUREMENT
from orderlake.queries.inputs import (
    ORDERS,
    UPDATES,
    read_order_lines,
    create_scratch_lake,
    raw_table_path,
    read_raw,
)
from orderlake.schemas import DIMENSION_KEYS
from orderlake.sources.tables import repartition_small_scan


def order_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order in the updates as new, changed or resent unchanged."""
    return updates.order_change_report(
        read_raw(spark, data_dir),
        repartition_small_scan(read_raw(spark, data_dir, UPDATES)),
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver, upsert the updates by order id, and return the merged table."""
    lake = create_scratch_lake(spark)
    load_silver(spark, raw_table_path(data_dir, ORDERS), lake.root)
    merge_updates(spark, raw_table_path(data_dir, UPDATES), lake.root)
    return lake.read(SILVER)


def monthly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fact and monthly KPI tables, merge the updates, and return all months, flagging the refreshed ones."""
    lake = create_scratch_lake(spark)
    monthly_kpi = MONTHLY_PROCUREMENT
    seed_fact(spark, raw_table_path(data_dir, ORDERS), lake.root, [monthly_kpi])
    refreshed_months = merge_updates(
        spark, raw_table_path(data_dir, UPDATES), lake.root
    )[monthly_kpi.name]
    joined = lake.read(monthly_kpi.name).join(
        refreshed_months.withColumn("refreshed", F.lit(True)), monthly_kpi.key, "left"
    )
    return joined.fillna(False, "refreshed")


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the three dimensions, upsert the updates, and return every member with its change type."""
    root = create_scratch_lake(spark).root
    seed_dimensions(spark, raw_table_path(data_dir, ORDERS), root)
    return merge_dimensions(spark, raw_table_path(data_dir, UPDATES), root)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every supplier, product and warehouse version, with the order lines reported in its validity period."""
    lake = create_scratch_lake(spark)
    seed_history(spark, raw_table_path(data_dir, ORDERS), lake.root)
    merge_history(spark, raw_table_path(data_dir, UPDATES), lake.root)
    silver = read_order_lines(spark, data_dir, "order_id", *DIMENSION_KEYS)
    raw_updates = repartition_small_scan(read_raw(spark, data_dir, UPDATES))
    return history.with_usage(
        lake.read(HISTORY_TABLE), history.merged_lines(silver, raw_updates)
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lake, merge the uploads that pass the quality gates, and report table row counts before and after."""
    root = create_scratch_lake(spark).root
    refresh_lake(spark, raw_table_path(data_dir, ORDERS), root)
    return refresh_incrementally(spark, raw_table_path(data_dir, UPDATES), root).report


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order month's metrics as of each upload date, with the change in spend caused by the updates."""
    return history.monthly_restatements(
        read_order_lines(spark, data_dir, "order_id"),
        repartition_small_scan(read_raw(spark, data_dir, UPDATES)),
    )
