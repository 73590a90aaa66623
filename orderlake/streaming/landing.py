"""Poll a landing directory for new, overwritten and empty workbooks. Spark's file source misses the latter two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import to_utc_timestamp_ntz
from orderlake.functions.numbers import total
from orderlake.operators.checkpoints import settle, staging
from orderlake.sources import files
from orderlake.sources.lake import Draft, Lake
from orderlake.sources.layout import layout_by_key
from orderlake.sources.workbooks import list_landed_workbooks, with_file_bytes
from orderlake.streaming.runner import (
    BatchHandler,
    TriggerConfig,
    for_each_batch,
    heartbeat_stream,
)

_PATH_LAYOUT = layout_by_key("path")


def watch_folder(
    landing: str,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """On each trigger, pass files with a new path, modification time or length to ``handler`` as uploads.

    Detected files are first recorded in a tracking table, which pins their IDs and upload times. They are marked as
    handled in the same draft as the output of ``handler``, so a restart neither skips nor duplicates a file.
    """
    spark = lake.spark
    tracking_table = f"register_of_{name}"

    def poll_directory(_heartbeat: DataFrame, _batch_id: int) -> None:
        if not files.exists(spark, landing):
            raise FileNotFoundError(f"{landing} does not exist")
        draft = lake.draft()
        new_uploads = settle(
            _detect_arrivals(
                list_landed_workbooks(spark, landing), draft, tracking_table
            )
        )
        if not draft.has(tracking_table) or not new_uploads.isEmpty():
            draft.replace_groups(
                {tracking_table: new_uploads}, new_uploads, _PATH_LAYOUT
            )
            draft.publish()
        pending = draft.read(tracking_table).filter(~F.col("handled"))
        num_batches = trigger_config.batches_for(
            *pending.agg(F.count("*"), total("length")).first()
        )
        for batch_index in range(num_batches):
            batch = pending.filter(
                F.pmod("workbook_id", F.lit(num_batches)) == batch_index
            )
            draft = lake.draft()
            with staging(spark) as stage:
                handler(with_file_bytes(batch), draft, stage)
            draft.replace_groups(
                {tracking_table: batch.withColumn("handled", F.lit(True))},
                batch,
                _PATH_LAYOUT,
            )
            draft.publish()

    return for_each_batch(
        heartbeat_stream(spark), lake, f"folder_{name}", poll_directory, trigger_config
    )


def _detect_arrivals(
    listing: DataFrame, draft: Draft, tracking_table: str
) -> DataFrame:
    """Return new and modified files. An overwrite dated no later than its predecessor is stamped now, to sort last."""
    if draft.has(tracking_table):
        tracked = draft.read(tracking_table).select(
            "path", F.struct("modified_ns", "length", "uploaded_at").alias("known")
        )
        is_unchanged = (F.col("modified_ns") == F.col("known.modified_ns")) & (
            F.col("length") == F.col("known.length")
        )
        file_ts = F.col("uploaded_at")
        previous_ts = F.col("known.uploaded_at")
        now = F.greatest(
            to_utc_timestamp_ntz(F.current_timestamp()),
            previous_ts + F.expr("INTERVAL 1 MICROSECOND"),
        )
        changed = listing.join(tracked, "path", "left").filter(
            ~is_unchanged.eqNullSafe(True)
        )
        listing = changed.withColumn(
            "uploaded_at", F.when(file_ts <= previous_ts, now).otherwise(file_ts)
        ).drop("known")
    return listing.withColumns(
        {"workbook_id": F.xxhash64("path", "uploaded_at"), "handled": F.lit(False)}
    )
