"""Event-driven ingestion: each incoming workbook replaces its bucket's Silver data, then Gold is refreshed.

Each bucket is a logical lake, stored in shared tables keyed by ``bucket_name``. A micro-batch therefore runs the same
few Spark jobs regardless of how many buckets it covers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.numbers import total
from orderlake.jobs.silver import BY_WORKBOOK, with_gate_failures, build_workbook_log
from orderlake.operators.checkpoints import Stage
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.parallel import run_concurrently
from orderlake.operators.versions import latest_per_key, drop_superseded
from orderlake.plans.audits import table_sizes
from orderlake.plans.kpis import KPI_TABLES, all_kpi_tables
from orderlake.plans.silver import workbook_silver
from orderlake.plans.star import (
    FACT,
    DIMENSION_KEY_BY_TABLE,
    all_dimensions,
    procurement_fact,
)
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import WORKBOOK_FILES
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.layout import layout_by_key
from orderlake.sources.tables import repartition_small_scan
from orderlake.sources.workbooks import bronze_rows, decode_workbooks, is_upload_table
from orderlake.streaming.corrections import CORRECTION_LOG, log_corrections
from orderlake.streaming.landing import watch_folder
from orderlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start,
)

BUCKET_KEY = ["bucket_name"]
BUCKET_LAYOUT = layout_by_key(*BUCKET_KEY)
ARRIVAL_ORDER = ["uploaded_at", "workbook_id"]

BUCKET_SILVER = "silver_orders_by_bucket"
BUCKET_GOLD = {
    table: f"{table}_by_bucket"
    for table in (*DIMENSION_KEY_BY_TABLE, FACT, *[kpi.name for kpi in KPI_TABLES])
}

# Tables that track the source workbooks of each bucket's Silver and Gold data, and the rejected files.
SILVER_SOURCES = "bucket_silver_sources"
GOLD_SOURCES = "bucket_gold_sources"
FAILED_LOADS = "failed_loads"
FAILED_GATES = "failed_gates"


def ingest_workbooks(
    spark: SparkSession,
    landing: str,
    root: str,
    gold: bool = False,
    corrections: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: Rulebook = STANDARD_RULES,
) -> StreamingQuery:
    """Load each bucket's latest loadable workbook into Silver and, with ``gold``, its latest passing one into Gold.

    ``landing`` is a directory with one subdirectory of .xlsx files per bucket, or a Parquet table of uploads. An
    overwritten file counts as a new upload. Empty, corrupt or superseded files leave the data unchanged, and files that
    fail a quality gate do not reach Gold. With ``corrections``, the changes each upload made to its file are logged.
    """
    lake = Lake(spark, root)

    def load_batch(uploads: DataFrame, draft: Draft, stage: Stage) -> None:
        blocks = stage(decode_workbooks(repartition_small_scan(uploads)))
        silver = workbook_silver(
            bronze_rows(blocks, [*BUCKET_KEY, "workbook_id"]), rules
        )
        entries = build_workbook_log(blocks)
        if not gold and not corrections:
            _load_silver(draft, entries, silver)
            return
        silver = stage(silver)
        # Publish Silver first, in its own draft. If the job stops before the rest is published, the batch is replayed:
        # Silver skips the workbooks it already has, while Gold and the correction log still process them.
        silver_draft = lake.draft()
        _load_silver(silver_draft, entries, silver)
        silver_draft.publish()
        steps = [
            step
            for step, enabled in ((_refresh_gold, gold), (log_corrections, corrections))
            if enabled
        ]
        run_concurrently(
            spark, [partial(step, draft, entries, silver, stage) for step in steps]
        )

    stream_name = ("workbooks_to_gold" if gold else "workbooks_to_silver") + (
        "_and_log" if corrections else ""
    )
    if is_upload_table(spark, landing):
        return start(
            read_parquet_stream(spark, landing, WORKBOOK_FILES, pace),
            lake,
            stream_name,
            load_batch,
            pace,
        )
    return watch_folder(landing, lake, stream_name, load_batch, pace)


def _load_silver(draft: Draft, entries: DataFrame, silver: DataFrame) -> None:
    sources, _ = run_concurrently(
        entries.sparkSession,
        [
            partial(
                _upsert_latest_sources,
                draft,
                SILVER_SOURCES,
                entries.filter(F.isnull("problem")),
            ),
            partial(
                draft.upsert,
                FAILED_LOADS,
                entries.filter(F.isnotnull("problem")),
                BY_WORKBOOK,
            ),
        ],
    )
    draft.replace_groups(
        {BUCKET_SILVER: _filter_by_workbook_ids(sources, silver)},
        sources,
        BUCKET_LAYOUT,
    )


def _refresh_gold(
    draft: Draft, entries: DataFrame, silver: DataFrame, stage: Stage
) -> None:
    gate_results = stage(
        with_gate_failures(entries.filter(F.isnull("problem")), silver)
    )
    gate_failures = gate_results.filter(F.isnotnull("failed_gate")).drop(
        "problem", "detail"
    )
    sources, _ = run_concurrently(
        gate_results.sparkSession,
        [
            partial(
                _upsert_latest_sources,
                draft,
                GOLD_SOURCES,
                gate_results.filter(F.isnull("failed_gate")),
            ),
            partial(draft.upsert, FAILED_GATES, gate_failures, BY_WORKBOOK),
        ],
    )
    silver = stage(_filter_by_workbook_ids(sources, silver))
    fact = procurement_fact(silver, BUCKET_KEY)
    tables = {
        **all_dimensions(silver, BUCKET_KEY),
        FACT: fact,
        **all_kpi_tables(fact, BUCKET_KEY),
    }
    draft.replace_groups(
        {BUCKET_GOLD[table]: df for table, df in tables.items()}, sources, BUCKET_LAYOUT
    )


def _upsert_latest_sources(
    draft: Draft, sources_table: str, candidates: DataFrame
) -> DataFrame:
    """Upsert each bucket's latest candidate if it is newer than the current source, and return the upserted rows."""
    latest = latest_per_key(candidates, BUCKET_KEY, ARRIVAL_ORDER)
    if draft.has(sources_table):
        latest = drop_superseded(
            latest,
            draft.read(sources_table, only=latest.select(*BUCKET_KEY)),
            BUCKET_KEY,
            ARRIVAL_ORDER,
        )
    return draft.upsert(sources_table, latest, BUCKET_LAYOUT)


def _filter_by_workbook_ids(sources: DataFrame, silver: DataFrame) -> DataFrame:
    return join_on(silver, sources.select("workbook_id"), ["workbook_id"], "left_semi")


def bucket_silver_status(spark: SparkSession, root: str) -> DataFrame:
    """Return each bucket's Silver source workbook, Silver row count and failed load count."""
    snapshot = Lake(spark, root).draft()
    status_dfs = [
        snapshot.read(SILVER_SOURCES),
        snapshot.read(BUCKET_SILVER)
        .groupBy(*BUCKET_KEY)
        .agg(F.count("*").alias("silver_rows")),
        snapshot.read(FAILED_LOADS)
        .groupBy(*BUCKET_KEY)
        .agg(F.count("*").alias("failed_loads")),
    ]
    source_exprs = [F.max(name).alias(name) for name in ARRIVAL_ORDER]
    count_exprs = [total(name).alias(name) for name in ("silver_rows", "failed_loads")]
    return union_all(status_dfs).groupBy(*BUCKET_KEY).agg(*source_exprs, *count_exprs)


def workbook_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Return each logged upload, its changes, and whether it is its bucket's current Silver or Gold source."""
    snapshot = Lake(spark, root).draft()
    log = snapshot.read(CORRECTION_LOG)
    for flag, table in {"in_silver": SILVER_SOURCES, "in_gold": GOLD_SOURCES}.items():
        sources = (
            snapshot.read(table)
            if snapshot.has(table)
            else snapshot.read(SILVER_SOURCES).limit(0)
        )
        current_sources = sources.select("workbook_id", F.lit(True).alias(flag))
        log = log.join(current_sources, "workbook_id", "left").fillna(False, flag)
    upload_columns = (
        "workbook_id",
        "bucket_name",
        "object_key",
        "version",
        "status",
        "previous_workbook_id",
    )
    return log.select(
        *upload_columns,
        "silver_rows",
        "rows_added",
        "rows_withdrawn",
        "cost_change",
        "in_silver",
        "in_gold",
    )


def bucket_gold_status(spark: SparkSession, root: str) -> DataFrame:
    """Return the nine table sizes and both source workbook IDs per bucket in Gold. The IDs differ if Gold is stale."""
    snapshot = Lake(spark, root).draft()
    silver_sources = snapshot.read(SILVER_SOURCES).select(
        *BUCKET_KEY, F.col("workbook_id").alias("silver_workbook_id")
    )
    gold_sources = snapshot.read(GOLD_SOURCES).select(
        *BUCKET_KEY, F.col("workbook_id").alias("gold_workbook_id")
    )
    tables = {
        table: snapshot.read(physical_table)
        for table, physical_table in BUCKET_GOLD.items()
    }
    return (
        table_sizes(tables, gold_sources.select(*BUCKET_KEY))
        .join(silver_sources, BUCKET_KEY)
        .join(gold_sources, BUCKET_KEY)
        .select(
            *BUCKET_KEY,
            "table_name",
            "silver_workbook_id",
            "gold_workbook_id",
            "row_count",
            "total_cost",
        )
    )
