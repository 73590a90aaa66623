"""Jobs that load Silver from a Bronze table or from workbooks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.checkpoints import staging
from orderlake.operators.joins import join_on
from orderlake.operators.lineage import Run
from orderlake.operators.parallel import is_large, run_concurrently
from orderlake.plans.silver import build_silver, workbook_silver
from orderlake.plans.star import gate_failure_reason, key_gate_report
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import BRONZE, NAME_ALIASES
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.layout import layout_by_key
from orderlake.sources.orders import ORDER_MONTH_LAYOUT
from orderlake.sources.tables import read_with_schema, repartition_small_scan
from orderlake.sources.workbooks import (
    LOADABLE,
    bronze_rows,
    decode_workbooks,
    read_workbook_files,
)

SILVER = "silver_orders"
WORKBOOK_SILVER = "silver_workbook_orders"
WORKBOOK_LOG = "workbook_log"

# State tables maintained by merges: the cleaned rows of each updated order's latest version, and the latest
# attributes of each supplier, product and warehouse.
LATEST_VERSIONS = "newest_order_versions"
LATEST_MEMBERS = "newest_members"

BY_WORKBOOK = layout_by_key("workbook_id")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverLoadResult:
    """Batch id and row counts for one run of the Silver job."""

    batch_id: str
    rows_read: int
    rows_removed: int
    rows_written: int


def load_silver(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    rules: Rulebook = STANDARD_RULES,
    run: Run | None = None,
    aliases_path: str | None = None,
) -> SilverLoadResult:
    """Overwrite Silver with cleaned, deduplicated Bronze rows, enriched with flags and costs.

    ``aliases_path`` points to a table of name aliases to use instead of those in ``rules``. Row counts come from the
    Parquet files, because task-level counters would double-count on a stage retry.
    """
    run = run or Run()
    bronze = read_with_schema(spark, bronze_path, BRONZE)
    aliases = (
        read_with_schema(spark, aliases_path, NAME_ALIASES) if aliases_path else None
    )
    month = ORDER_MONTH_LAYOUT.partition({}) if is_large(bronze) else None
    draft = Lake(spark, root).draft()
    silver = build_silver(repartition_small_scan(bronze), rules, run, aliases, month)
    rows_read, rows_written = run_concurrently(
        spark,
        [
            bronze.count,
            lambda: publish_silver(draft, silver, regroup=month is None).count(),
        ],
    )
    result = SilverLoadResult(
        run.batch_id, rows_read, rows_read - rows_written, rows_written
    )
    log.info("%s", result)
    return result


def publish_silver(draft: Draft, silver: DataFrame, regroup: bool = True) -> DataFrame:
    """Overwrite Silver, drop the state tables from previous merges, and publish the draft."""
    stored = draft.replace(SILVER, silver, ORDER_MONTH_LAYOUT, regroup)
    draft.forget(LATEST_VERSIONS)
    draft.forget(LATEST_MEMBERS)
    draft.publish()
    return stored


def load_workbooks(
    spark: SparkSession,
    source: str,
    root: str,
    rules: Rulebook = STANDARD_RULES,
    run: Run | None = None,
) -> DataFrame:
    """Write the Silver rows of each loadable workbook, keyed by ``workbook_id``, and return this run's log entries.

    ``source`` is an .xlsx file, a folder of them, or a Parquet table of uploads. Reloading a workbook replaces its
    rows. A file that fails to load is logged with the reason and leaves the table unchanged.
    """
    draft = Lake(spark, root).draft()
    with staging(spark) as stage:
        blocks = stage(
            decode_workbooks(repartition_small_scan(read_workbook_files(spark, source)))
        )
        log_entries = draft.upsert(
            WORKBOOK_LOG, build_workbook_log(blocks), BY_WORKBOOK
        )
        loadable_ids = log_entries.filter(F.isnull("problem")).select("workbook_id")
        draft.replace_groups(
            {WORKBOOK_SILVER: workbook_silver(bronze_rows(blocks), rules, run)},
            loadable_ids,
            BY_WORKBOOK,
        )
    draft.publish()
    return log_entries


def build_workbook_log(blocks: DataFrame) -> DataFrame:
    """Return one row per decoded file, with any load failure described in ``problem`` and ``detail``."""
    status = F.col("status")
    detail = (
        F.when(status == "missing_columns", F.array_join("missing_columns", ", "))
        .when(status == "duplicate_header", F.array_join("headers", ", "))
        .otherwise(F.col("error"))
    )
    problem = F.nullif(status, F.lit(LOADABLE))
    upload_columns = ("workbook_id", "bucket_name", "object_key", "uploaded_at")
    return blocks.select(
        *upload_columns, problem.alias("problem"), detail.alias("detail")
    ).distinct()


def with_gate_failures(log_entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``failed_gate`` to the workbook log by validating each file's cleaned rows. Files with no rows pass."""
    gate_results = key_gate_report(orders, ["workbook_id"]).select(
        "workbook_id", gate_failure_reason().alias("failed_gate")
    )
    return join_on(log_entries, gate_results, ["workbook_id"], "left")
