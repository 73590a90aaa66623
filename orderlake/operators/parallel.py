"""Parallelism helpers for cases where Spark underuses the cluster: small actions, large inputs and row explosion."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import directory_size

Result = TypeVar("Result")

# Target Parquet input size for a task that holds its rows in memory, where they expand about 15x.
TASK_BYTES = 4 * 1024 * 1024
_FILE_SAMPLE_SIZE = 256


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` concurrently and return results in order. They inherit the job group for cancellation."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_before_explode(frame: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all shuffle partitions, which AQE would otherwise coalesce based on their pre-explode size."""
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(frame: DataFrame) -> int:
    """Estimate the task count at one task per ``TASK_BYTES`` of input, sampling file sizes if there are many files."""
    paths = [] if frame.isStreaming else sorted(frame.select().inputFiles())
    if not paths:
        return 1
    sample = paths[:: math.ceil(len(paths) / _FILE_SAMPLE_SIZE)]
    input_bytes = (
        sum(directory_size(frame.sparkSession, unquote(path)) for path in sample)
        * len(paths)
        / len(sample)
    )
    return math.ceil(input_bytes / TASK_BYTES)


def is_large(frame: DataFrame) -> bool:
    """Return whether ``frame`` reads more than ``TASK_BYTES`` per core."""
    return (
        estimate_task_count(frame) > frame.sparkSession.sparkContext.defaultParallelism
    )


def deal_out(
    frame: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` based on the input size of ``like`` (default: ``frame``). No-op for small inputs.

    Aggregating or joining on the keys then needs no further shuffle, and memory per task does not grow with the input.
    Spark would otherwise partially aggregate each input split, which saves nothing when most keys are distinct.
    """
    num_tasks = estimate_task_count(frame if like is None else like)
    if num_tasks <= frame.sparkSession.sparkContext.defaultParallelism:
        return frame
    return frame.repartition(
        num_tasks, *[f"`{key.replace('`', '``')}`" for key in keys]
    )
