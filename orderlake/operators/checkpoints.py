"""Intermediate results that outlive an executor, kept in the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import scratch_folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="orderlake-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def settle(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to materialize it for reuse and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame in the shared directory and reads it back, valid until the block exits.

    Staged Parquet tables support column pruning and give the planner accurate sizes. Loops must use staging instead of
    ``settle``: a checkpoint retains its source plan's size estimate, which every join multiplies until planning stalls.
    A staged table's upstream shuffle files are never read again, so they are deleted immediately.
    """
    with scratch_folder(spark, get_shared_dir(spark)) as staging_dir:

        def stage(frame: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            with _enable_shuffle_cleanup(frame.sparkSession):
                frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield stage


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
