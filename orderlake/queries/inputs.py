"""Readers for the raw tables in a data directory, and derived inputs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators.checkpoints import new_shared_path
from orderlake.plans.narrow import narrow_silver
from orderlake.plans.silver import standardize_orders
from orderlake.plans.star import add_fact_columns, entity_dimension
from orderlake.sources.lake import Lake
from orderlake.sources.tables import read_with_schema, repartition_small_scan
from orderlake.sources.workbooks import decode_workbooks

ORDERS = "purchase_orders"
UPDATES = "order_updates"
WORKBOOKS = "order_workbooks"
NOTICES = "upload_notices"
EVENTS = "job_events"
ALIASES = "name_aliases"

RAW_SCHEMAS = {
    ORDERS: schemas.BRONZE,
    UPDATES: schemas.ORDER_UPDATES,
    WORKBOOKS: schemas.WORKBOOK_FILES,
    NOTICES: schemas.UPLOAD_NOTICES,
    EVENTS: schemas.JOB_EVENTS,
    ALIASES: schemas.NAME_ALIASES,
}


def raw_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str = ORDERS) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_with_schema(spark, raw_table_path(data_dir, table), RAW_SCHEMAS[table])


def read_history_and_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw order history and all order updates."""
    return read_raw(spark, data_dir).unionByName(
        read_raw(spark, data_dir, UPDATES).select(*schemas.ORDER_COLUMNS)
    )


def read_cleaned_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and standardize the given columns of the order history.

    Skips deduplication to avoid a shuffle, so use it only where duplicates cannot affect the result.
    """
    return standardize_orders(read_raw(spark, data_dir).select(*columns))


def read_order_lines(
    spark: SparkSession, data_dir: str, *string_columns: str
) -> DataFrame:
    """Read the order history as Silver rows with the derived fact columns.

    Id and text columns are included only if listed in ``string_columns``.
    """
    return build_order_lines(read_raw(spark, data_dir), *string_columns)


def build_order_lines(bronze: DataFrame, *string_columns: str) -> DataFrame:
    """Apply the ``read_order_lines`` transformations to any scan of raw order rows."""
    return add_fact_columns(
        narrow_silver(repartition_small_scan(bronze), string_columns)
    )


def build_dimension(bronze: DataFrame, dimension: schemas.Dimension) -> DataFrame:
    """Build a dimension directly from raw rows, deduplicating first so each distinct variant is cleaned once."""
    return entity_dimension(
        standardize_orders(bronze.select(*dimension.columns).distinct()), dimension
    )


def read_workbook_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode all uploaded workbooks."""
    return decode_workbooks(
        repartition_small_scan(read_raw(spark, data_dir, WORKBOOKS))
    )


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared checkpoint directory.

    The lake is not deleted afterwards, because the query's result is read from it.
    """
    return Lake(spark, new_shared_path(spark, "lake"))
