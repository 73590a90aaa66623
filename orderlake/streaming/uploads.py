"""Load orchestration: consume upload notices, emit load and refresh requests, and track upload outcomes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.checkpoints import Stage
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import union_all
from orderlake.operators.parallel import run_concurrently
from orderlake.plans.outcomes import (
    SLOT_KEY,
    load_requests,
    upload_outcomes,
    upload_timeline,
)
from orderlake.schemas import JOB_EVENTS, UPLOAD_NOTICES, WORKBOOK_FILES
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.layout import Layout, layout_by_month, layout_by_week
from orderlake.sources.notices import (
    SILVER_JOB,
    SUCCEEDED,
    UPLOAD_KEY,
    job_state_changes,
    parse_notice_records,
)
from orderlake.sources.workbooks import is_upload_table, list_landed_workbooks
from orderlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start,
    heartbeat_stream,
)

LOAD_REQUESTS = "load_requests"
KNOWN_WORKBOOKS = "known_workbooks"
UNUSABLE_NOTICES = "unusable_notices"
REFRESH_REQUESTS = "refresh_requests"
UPLOAD_TIMELINE = "upload_timeline"
UPLOAD_OUTCOMES = "upload_outcomes"

UPLOAD_LAYOUT = layout_by_week("event_time", *UPLOAD_KEY)
_SLOT_LAYOUT = Layout(SLOT_KEY, "slot_hour div (7 * 24)")


def dispatch_uploads(
    spark: SparkSession,
    notices_path: str,
    workbooks_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert one Silver load request per uploaded file, even if its notices are duplicated or late.

    Every record in a notice is processed. Uploads are tracked too, so a request gets its workbook ID once both have
    arrived, in either order. Payloads and records that identify no upload are quarantined with the reason.
    """
    is_table_source = is_upload_table(spark, workbooks_path)

    def select_upload_keys(uploads: DataFrame) -> DataFrame:
        return uploads.withColumnRenamed("uploaded_at", "event_time").select(
            *UPLOAD_KEY, "workbook_id"
        )

    def dispatch_batch(batch: DataFrame, draft: Draft, stage: Stage) -> None:
        events = stage(batch.distinct())
        records = drop_null_rows(events, "notice_id").drop("workbook_id")
        valid_records = records.filter(F.isnull("problem"))
        landed_files = (
            drop_null_rows(events, "workbook_id")
            if is_table_source
            else list_landed_workbooks(spark, workbooks_path)
        )
        invalid_records = drop_null_rows(records, "problem").drop(*UPLOAD_KEY)
        landed_files, _ = run_concurrently(
            spark,
            [
                partial(
                    draft.append_unseen,
                    KNOWN_WORKBOOKS,
                    select_upload_keys(landed_files),
                    UPLOAD_LAYOUT,
                    [*UPLOAD_KEY, "workbook_id"],
                ),
                partial(
                    draft.append,
                    UNUSABLE_NOTICES,
                    invalid_records,
                    layout_by_month("received_at", "notice_id"),
                ),
            ],
        )
        affected_keys = (
            valid_records.select(*UPLOAD_KEY)
            .union(landed_files.select(*UPLOAD_KEY))
            .distinct()
        )
        existing_requests = (
            draft.read(LOAD_REQUESTS, only=affected_keys)
            if draft.has(LOAD_REQUESTS)
            else None
        )
        workbooks = draft.read(KNOWN_WORKBOOKS, only=affected_keys)
        draft.upsert(
            LOAD_REQUESTS,
            load_requests(valid_records, workbooks, existing_requests),
            UPLOAD_LAYOUT,
        )

    notices = parse_notice_records(
        read_parquet_stream(spark, notices_path, UPLOAD_NOTICES, pace)
    )
    if is_table_source:
        uploads = select_upload_keys(
            read_parquet_stream(spark, workbooks_path, WORKBOOK_FILES[:-1], pace)
        )
    else:
        uploads = heartbeat_stream(spark).select(
            F.lit(None).cast("long").alias("workbook_id")
        )
    return start(
        union_all([notices, uploads]),
        Lake(spark, root),
        "upload_dispatch",
        dispatch_batch,
        pace,
    )


def request_gold_refreshes(
    spark: SparkSession,
    events_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    job_name: str = SILVER_JOB,
) -> StreamingQuery:
    """Append one Gold refresh request for each event that reports a successful run of the Silver job."""
    state_changes = job_state_changes(
        read_parquet_stream(spark, events_path, JOB_EVENTS, pace), job_name
    )
    requests = state_changes.filter(F.col("run_state") == SUCCEEDED).drop("run_state")

    def append_requests(batch: DataFrame, draft: Draft, _: Stage) -> None:
        draft.append_unseen(
            REFRESH_REQUESTS,
            batch.distinct(),
            layout_by_week("event_time", "event_id"),
            ["event_id"],
        )

    return start(requests, Lake(spark, root), "gold_triggers", append_requests, pace)


def track_upload_outcomes(
    spark: SparkSession,
    notices_path: str,
    events_path: str,
    root: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    job_name: str = SILVER_JOB,
) -> StreamingQuery:
    """Track whether the Silver job loaded each notified upload within an hour, with one outcome row per upload.

    Either stream may lag the other by days, so a watermark cannot determine when an outcome is final. Both are
    persisted to a timeline table instead. An upload gets an outcome as soon as its notice arrives, and each batch
    recomputes outcomes only for the objects and hours it affects.
    """
    records = parse_notice_records(
        read_parquet_stream(spark, notices_path, UPLOAD_NOTICES, pace)
    )
    state_changes = job_state_changes(
        read_parquet_stream(spark, events_path, JOB_EVENTS, pace), job_name
    )

    def update_outcomes(batch: DataFrame, draft: Draft, _: Stage) -> None:
        new_events = draft.append(UPLOAD_TIMELINE, batch.distinct(), _SLOT_LAYOUT)
        affected_events = draft.read(
            UPLOAD_TIMELINE, only=new_events.select(*SLOT_KEY).distinct()
        )
        draft.upsert(UPLOAD_OUTCOMES, upload_outcomes(affected_events), UPLOAD_LAYOUT)

    timeline = upload_timeline(records.filter(F.isnull("problem")), state_changes)
    return start(timeline, Lake(spark, root), "upload_outcomes", update_outcomes, pace)
