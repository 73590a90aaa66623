"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.merge import seed_fact
from orderlake.jobs.silver import SILVER
from orderlake.plans.kpis import SUPPLIER_PERFORMANCE
from orderlake.queries.inputs import (
    EVENTS,
    NOTICES,
    ORDERS,
    UPDATES,
    WORKBOOKS,
    build_dimension,
    create_scratch_lake,
    raw_table_path,
    read_raw,
)
from orderlake.schemas import DIMENSIONS
from orderlake.streaming import updates, uploads, workbooks


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks and report, per bucket, which one is loaded in Silver and how many were rejected."""
    root = create_scratch_lake(spark).root
    workbooks.ingest_workbooks(
        spark, raw_table_path(data_dir, WORKBOOKS), root
    ).awaitTermination()
    return workbooks.bucket_silver_status(spark, root)


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks and return the Silver rows from each bucket's latest loadable workbook."""
    lake = create_scratch_lake(spark)
    workbooks.ingest_workbooks(
        spark, raw_table_path(data_dir, WORKBOOKS), lake.root
    ).awaitTermination()
    return lake.read(workbooks.BUCKET_SILVER)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks and report the row counts and source workbook of each bucket's nine Gold tables."""
    root = create_scratch_lake(spark).root
    workbooks.ingest_workbooks(
        spark, raw_table_path(data_dir, WORKBOOKS), root, gold=True
    ).awaitTermination()
    return workbooks.bucket_gold_status(spark, root)


def stream_workbook_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload as a file version: what it added, removed or failed to load, and whether it is current."""
    root = create_scratch_lake(spark).root
    landing_path = raw_table_path(data_dir, WORKBOOKS)
    workbooks.ingest_workbooks(
        spark, landing_path, root, gold=True, corrections=True
    ).awaitTermination()
    return workbooks.workbook_corrections(spark, root)


def stream_upload_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one load request per file referenced in the upload notifications."""
    lake = create_scratch_lake(spark)
    notices_path = raw_table_path(data_dir, NOTICES)
    uploads.dispatch_uploads(
        spark, notices_path, raw_table_path(data_dir, WORKBOOKS), lake.root
    ).awaitTermination()
    return lake.read(uploads.LOAD_REQUESTS)


def stream_gold_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one Gold refresh request per Silver job success event."""
    lake = create_scratch_lake(spark)
    uploads.request_gold_refreshes(
        spark, raw_table_path(data_dir, EVENTS), lake.root
    ).awaitTermination()
    return lake.read(uploads.REFRESH_REQUESTS)


def stream_upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the Silver job loaded each upload in the notification stream within an hour."""
    lake = create_scratch_lake(spark)
    notices_path = raw_table_path(data_dir, NOTICES)
    uploads.track_upload_outcomes(
        spark, notices_path, raw_table_path(data_dir, EVENTS), lake.root
    ).awaitTermination()
    return lake.read(uploads.UPLOAD_OUTCOMES)


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated order updates to Silver as they arrive, and return the table."""
    lake = create_scratch_lake(spark)
    updates.append_to_silver(
        spark, raw_table_path(data_dir, UPDATES), lake.root
    ).awaitTermination()
    return lake.read(SILVER)


def stream_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the supplier KPI table from the history, then update it as new and corrected orders arrive."""
    lake = create_scratch_lake(spark)
    seed_fact(
        spark, raw_table_path(data_dir, ORDERS), lake.root, [SUPPLIER_PERFORMANCE]
    )
    updates.merge_arriving_updates(
        spark, raw_table_path(data_dir, UPDATES), lake.root
    ).awaitTermination()
    return lake.read(SUPPLIER_PERFORMANCE.name)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incoming order rows by day and warehouse: volume, quality issues, missing ids and late data."""
    lake = create_scratch_lake(spark)
    updates.monitor_daily_quality(
        spark, raw_table_path(data_dir, UPDATES), lake.root
    ).awaitTermination()
    return lake.read(updates.DAILY_QUALITY)


def stream_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming order rows whose supplier, product or warehouse does not match the dimension tables."""
    lake = create_scratch_lake(spark)
    history = read_raw(spark, data_dir)
    draft = lake.draft()
    draft.replace_all(
        {
            dimension.table: build_dimension(history, dimension)
            for dimension in DIMENSIONS
        }
    )
    draft.publish()
    updates.check_arriving_rows(
        spark, raw_table_path(data_dir, UPDATES), lake.root
    ).awaitTermination()
    return lake.read(updates.FAILED_CHECKS)
