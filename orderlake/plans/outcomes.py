"""Build load requests from upload notifications and determine each upload's outcome within one hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.shapes import explode_rows
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import union_all
from orderlake.sources.notices import FAILED_STATES, SUCCEEDED, UPLOAD_KEY

# A slot is one object in one clock hour. Its uploads' outcomes depend only on events in that hour and the next.
SLOT_KEY = ("bucket_name", "object_key", "slot_hour")


def load_requests(
    records: DataFrame, workbooks: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return one request per upload in ``records`` or the ``existing`` requests, with its workbook ID if any.

    ``deliveries`` and ``first_received_at`` are aggregated across new and existing requests.
    """
    requests = records.groupBy(*UPLOAD_KEY).agg(
        F.count_distinct("notice_id").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    if existing is not None:
        requests = (
            requests.unionByName(existing.drop("workbook_id"))
            .groupBy(*UPLOAD_KEY)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.min("first_received_at").alias("first_received_at"),
            )
        )
    workbook_ids = workbooks.groupBy(*UPLOAD_KEY).agg(
        F.max("workbook_id").alias("workbook_id")
    )
    return requests.join(workbook_ids, list(UPLOAD_KEY), "left")


def _epoch_hour(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def upload_timeline(uploads: DataFrame, job_events: DataFrame) -> DataFrame:
    """Union uploads and job events, keyed by ``SLOT_KEY``. Job events also appear in the previous hour's slot."""
    hour = _epoch_hour(F.col("event_time"))
    upload_rows = uploads.select(
        *UPLOAD_KEY, hour.alias("slot_hour"), F.lit(True).alias("is_upload")
    )
    slot_hours = F.explode(F.array(hour - 1, hour)).alias("slot_hour")
    event_rows = drop_null_rows(job_events, "bucket_name", "object_key").select(
        *UPLOAD_KEY, slot_hours, F.lit(False).alias("is_upload"), "run_id", "run_state"
    )
    return union_all([upload_rows, event_rows])


def upload_outcomes(timeline: DataFrame) -> DataFrame:
    """Return each upload's run count, outcome and load time.

    The outcome is ``loaded``, ``failed``, ``unfinished`` or ``not_started``.

    A range join would pair every upload of a frequently overwritten object with every nearby event. Instead, a window
    scans each slot once in descending time order, tracking the next success, failure and event, and the number of
    visible runs. Duplicate rows do not affect the result. ``timeline`` is read twice.
    """
    time = F.col("event_time")
    is_upload = F.col("is_upload")
    state = F.col("run_state")
    event_flags = {
        "success": state == SUCCEEDED,
        "failure": state.isin(*FAILED_STATES),
        "event": ~is_upload,
    }
    events_by_time = (
        union_all([timeline, _run_visibility_changes(timeline)])
        .groupBy(*SLOT_KEY, "event_time")
        .agg(
            F.bool_or(is_upload).alias("is_upload"),
            F.sum("runs").alias("runs"),
            *[
                F.bool_or(condition).alias(flag)
                for flag, condition in event_flags.items()
            ],
        )
    )
    lookahead = Window.partitionBy(*SLOT_KEY).orderBy(time.desc())
    next_times = {
        f"next_{flag}": F.min(F.when(F.col(flag), time)).over(lookahead)
        for flag in event_flags
    }
    deadline = time + F.expr("INTERVAL 1 HOUR")
    loaded = F.col("next_success") <= deadline
    outcome = (
        F.when(loaded, "loaded")
        .when(F.col("next_failure") <= deadline, "failed")
        .when(F.col("next_event") <= deadline, "unfinished")
        .otherwise("not_started")
    )
    return (
        events_by_time.withColumns(
            {**next_times, "runs": F.coalesce(F.sum("runs").over(lookahead), F.lit(0))}
        )
        .filter(is_upload)
        .select(
            *UPLOAD_KEY,
            "runs",
            outcome.alias("outcome"),
            F.when(loaded, F.col("next_success")).alias("loaded_at"),
        )
    )


def _run_visibility_changes(timeline: DataFrame) -> DataFrame:
    """Return ``runs`` deltas for a descending time scan: 1 when a run becomes visible, -1 when it no longer is.

    A run is visible to an upload if its last event in the slot's hour is at or after the upload, or its first event in
    the next hour is at most one hour after the upload. It is hidden only in the gap, if any, between those ranges.
    """
    time = F.col("event_time")
    in_slot_hour = _epoch_hour(time) == F.col("slot_hour")
    last_event = F.col("last")
    next_event = F.col("following")
    gap_end = next_event - F.expr("INTERVAL 1 HOUR 1 MICROSECOND")
    has_gap = F.coalesce(last_event <= gap_end, F.lit(True))
    deltas = (
        (next_event, 1),
        (F.when(has_gap, gap_end), -1),
        (F.when(has_gap, last_event), 1),
    )
    return (
        drop_null_rows(timeline, "run_id")
        .groupBy(*SLOT_KEY, "run_id")
        .agg(
            F.max(F.when(in_slot_hour, time)).alias("last"),
            F.min(F.when(~in_slot_hour, time)).alias("following"),
        )
        .select(
            *SLOT_KEY,
            explode_rows(
                {"event_time": timestamp, "runs": F.lit(delta)}
                for timestamp, delta in deltas
            ),
        )
        .filter(time.isNotNull())
    )
