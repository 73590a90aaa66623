"""Queries for ingesting uploaded workbooks into Bronze, Silver and Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.gold import backfill
from orderlake.jobs.silver import WORKBOOK_SILVER, load_workbooks
from orderlake.plans import profiling
from orderlake.queries.inputs import (
    WORKBOOKS,
    create_scratch_lake,
    raw_table_path,
    read_workbook_blocks,
)
from orderlake.sources.workbooks import bronze_rows, intake_report, sheet_cells


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is a workbook with the required columns, and its data row count."""
    return intake_report(read_workbook_blocks(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header with its normalized column name and the number of workbooks that use it."""
    header_pairs = F.inline_outer(F.arrays_zip("raw_headers", "headers")).alias(
        "raw_header", "column_name"
    )
    return (
        read_workbook_blocks(spark, data_dir)
        .select("workbook_id", header_pairs)
        .filter(F.isnotnull("column_name"))
        .groupBy("raw_header", "column_name")
        .agg(F.count_distinct("workbook_id").alias("workbooks"))
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per workbook and missing required column, for reporting back to the uploader."""
    missing_column = F.explode("missing_columns").alias("column_name")
    return (
        read_workbook_blocks(spark, data_dir)
        .select("workbook_id", "bucket_name", "object_key", missing_column)
        .distinct()
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loadable workbooks into the Bronze schema, matching columns by header."""
    return bronze_rows(read_workbook_blocks(spark, data_dir))


def infer_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date cell with both the format inferred for its file and column, and the declared formats."""
    return profiling.infer_date_formats(
        sheet_cells(read_workbook_blocks(spark, data_dir))
    )


def silver_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each workbook as a separate run and return the stored Silver rows."""
    lake = create_scratch_lake(spark)
    load_workbooks(spark, raw_table_path(data_dir, WORKBOOKS), lake.root)
    return lake.read(WORKBOOK_SILVER)


def workbook_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Silver and Gold from all acceptable workbooks, and report the size of each table."""
    return backfill(
        spark, raw_table_path(data_dir, WORKBOOKS), create_scratch_lake(spark).root
    ).report
