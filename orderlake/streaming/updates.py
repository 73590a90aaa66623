"""Streaming jobs that process order updates from follow-up sheets. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import to_calendar_date
from orderlake.functions.numbers import ratio
from orderlake.functions.shapes import alias_columns
from orderlake.jobs.merge import apply_updates
from orderlake.jobs.silver import LATEST_MEMBERS, SILVER
from orderlake.operators.checkpoints import Stage
from orderlake.operators.cleaning import drop_duplicate_rows
from orderlake.plans.audits import check_against_dimensions, dimension_lookups
from orderlake.plans.silver import enrich_orders, flag_orders, standardize_orders
from orderlake.plans.star import DIMENSION_COLUMNS
from orderlake.rules import STANDARD_RULES, Rulebook
from orderlake.schemas import DIMENSION_KEYS, DIMENSIONS, ORDER_COLUMNS, ORDER_UPDATES
from orderlake.sources.lake import Draft, Lake, index_table_name
from orderlake.sources.layout import layout_by_key, layout_by_month
from orderlake.sources.orders import ORDER_MONTH_LAYOUT
from orderlake.sources.tables import repartition_small_scan
from orderlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start,
)

SHEET_ROW_KEY = ("upload_id", "sheet_row")

DAILY_QUALITY = "daily_quality"
COUNTED_ROWS = "counted_sheet_rows"
SHEET_TALLIES = "sheet_tallies"
FAILED_CHECKS = "failed_dimension_checks"

# An update counts as late if the order was placed more than this many days before the upload.
OLD_ORDER_DAYS = 90


def append_to_silver(
    spark: SparkSession,
    updates_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: Rulebook = STANDARD_RULES,
) -> StreamingQuery:
    """Clean incoming rows, deduplicate them across sheets and append those not already in Silver.

    Each batch is compared only against the Silver partitions that its rows belong to.
    """

    def append_batch(batch: DataFrame, draft: Draft, _: Stage) -> None:
        silver = enrich_orders(
            drop_duplicate_rows(
                standardize_orders(repartition_small_scan(batch), rules)
            ),
            rules,
        )
        draft.append_unseen(SILVER, silver, ORDER_MONTH_LAYOUT, ORDER_COLUMNS)
        for stale_table in (index_table_name(SILVER), LATEST_MEMBERS):
            draft.forget(stale_table)

    updates = read_parquet_stream(spark, updates_path, ORDER_UPDATES, pace).select(
        *ORDER_COLUMNS
    )
    return start(updates, Lake(spark, root), "silver_append", append_batch, pace)


def merge_arriving_updates(
    spark: SparkSession,
    updates_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: Rulebook = STANDARD_RULES,
) -> StreamingQuery:
    """Merge each micro-batch of updates into the lake, keeping the KPI tables current as orders are corrected."""

    def merge_batch(batch: DataFrame, draft: Draft, stage: Stage) -> None:
        apply_updates(draft, stage(batch), stage, rules)

    updates = read_parquet_stream(spark, updates_path, ORDER_UPDATES, pace)
    return start(updates, Lake(spark, root), "order_merge", merge_batch, pace)


def monitor_daily_quality(
    spark: SparkSession,
    updates_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: Rulebook = STANDARD_RULES,
) -> StreamingQuery:
    """Maintain counts of rows, quality issues, null keys and late updates per upload day and warehouse.

    Redelivered sheets are ignored, and late sheets update their original upload day. Rows are pre-aggregated per sheet
    and the days affected by a batch are recomputed from those counts, which keeps the distinct sheet count exact.
    """
    group_keys = ["upload_day", "warehouse_id"]
    upload_day_layout = layout_by_month("upload_day", "upload_day")
    upload_day = to_calendar_date(F.col("uploaded_at"))
    quality_flags = {
        "issue_rows": F.col("has_quality_issue"),
        "null_key_rows": F.greatest(*map(F.isnull, DIMENSION_KEYS)),
        "old_order_rows": F.datediff(upload_day, to_calendar_date(F.col("order_date")))
        > OLD_ORDER_DAYS,
    }
    orders = standardize_orders(
        read_parquet_stream(spark, updates_path, ORDER_UPDATES, pace), rules
    )
    flagged_rows = flag_orders(orders, rules).select(
        *SHEET_ROW_KEY,
        upload_day.alias("upload_day"),
        "warehouse_id",
        *alias_columns(quality_flags),
    )

    def update_metrics(batch: DataFrame, draft: Draft, _: Stage) -> None:
        count_exprs = [
            F.count("*").alias("row_count"),
            *[F.count_if(name).alias(name) for name in quality_flags],
        ]
        new_rows = draft.append_unseen(
            COUNTED_ROWS,
            batch.distinct(),
            layout_by_month("upload_day", "upload_id"),
            SHEET_ROW_KEY,
        )
        new_counts = draft.append(
            SHEET_TALLIES,
            new_rows.groupBy(*group_keys, "upload_id").agg(*count_exprs),
            upload_day_layout,
        )
        metrics = (
            draft.read(SHEET_TALLIES, only=new_counts.select("upload_day").distinct())
            .groupBy(*group_keys)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count_distinct("upload_id").alias("uploads"),
                *[F.sum(name).alias(name) for name in quality_flags],
            )
            .withColumn("issue_share", ratio(F.col("issue_rows"), F.col("row_count")))
        )
        draft.upsert(DAILY_QUALITY, metrics, upload_day_layout)

    return start(flagged_rows, Lake(spark, root), "daily_quality", update_metrics, pace)


def check_arriving_rows(
    spark: SparkSession,
    updates_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: Rulebook = STANDARD_RULES,
) -> StreamingQuery:
    """Record incoming rows whose supplier, product or warehouse is missing, unknown or inconsistent with its dimension.

    Dimensions are read from a snapshot taken when the stream starts. Redelivered rows are not recorded again.
    """
    lake = Lake(spark, root)
    snapshot = lake.draft()
    lookups = dimension_lookups(
        {dimension.table: snapshot.read(dimension.table) for dimension in DIMENSIONS}
    )
    check_columns = [f"{dimension.entity}_check" for dimension in DIMENSIONS]
    has_failed_check = F.greatest(*[F.col(name) != "ok" for name in check_columns])

    def validate_batch(batch: DataFrame, draft: Draft, _: Stage) -> None:
        failures = check_against_dimensions(batch, lookups).filter(has_failed_check)
        entries = failures.select(
            *SHEET_ROW_KEY, "order_id", *DIMENSION_KEYS, *check_columns
        ).distinct()
        draft.append_unseen(
            FAILED_CHECKS, entries, layout_by_key("upload_id"), SHEET_ROW_KEY
        )

    updates = read_parquet_stream(spark, updates_path, ORDER_UPDATES, pace)
    orders = standardize_orders(
        updates.select(*SHEET_ROW_KEY, "order_id", *DIMENSION_COLUMNS), rules
    )
    return start(orders, lake, "dimension_checks", validate_batch, pace)
