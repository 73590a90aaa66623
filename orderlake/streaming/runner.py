"""Shared streaming utilities: a rate-limited file source and exactly-once publishing of micro-batches.

The queries themselves are stateless. Any state is stored in lake tables and published together with the results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from orderlake.operators.checkpoints import Stage, staging
from orderlake.sources.lake import Draft, Lake

BatchHandler = Callable[[DataFrame, Draft, Stage], object]

# By default, Spark silently skips new files that are more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and input limits for micro-batches.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and then stops.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 32 * 1024**3

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited by ``max_files`` if set, otherwise by ``max_bytes``."""
        limit = (
            ("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else ("maxBytesPerTrigger", self.max_bytes)
        )
        return spark.readStream.option(*limit).option("maxFileAge", _MAX_FILE_AGE)

    def batches_for(self, num_files: int, num_bytes: int) -> int:
        """Return the number of batches needed for the given file count and total size."""
        num_batches = (
            num_files / self.max_files
            if self.max_files
            else (num_bytes + 1) / self.max_bytes
        )
        return min(math.ceil(num_batches), num_files)

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream Parquet files from a directory. A single file is supported by rewriting its path as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}" if name.endswith(".parquet") else path
    return trigger_config.reader(spark).schema(schema).parquet(pattern)


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, for jobs that poll for new data themselves."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )


def start(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that runs ``handler`` on each micro-batch and publishes the draft along with the batch ID.

    Spark replays the last batch on restart. It is skipped if the lake has already recorded its ID.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = (
            lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or name
        )
        draft = lake.draft()
        if batch_id > draft.mark(stream_id):
            with staging(lake.spark) as stage:
                handler(batch, draft, stage)
            draft.set_mark(stream_id, batch_id)
            draft.publish()

    return for_each_batch(stream, lake, name, publish_batch, trigger_config)


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that is checkpointed in the lake under ``name``."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{lake.root}/_streams/{name}"
    )
    return writer.trigger(**trigger_config.trigger()).start()
