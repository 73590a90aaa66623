"""Distributed file listing and reading that never collects the full list of paths on one node.

Unlike Spark's built-in file source, this includes zero-byte files. Functions that run in tasks are nested so that they
are pickled by value and the package does not have to be installed on executors.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.operators.checkpoints import settle
from orderlake.operators.joins import union_all
from orderlake.operators.parallel import repartition_before_explode


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return the ``path``, ``modified_ns`` and ``length`` of each file at or under ``root`` that ends in ``suffix``.

    The tree is traversed breadth-first, with each level's directories distributed across the cluster.
    """
    schema = StructType.fromDDL(
        "path string, modified_ns long, length long, is_folder boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    resolve_path = _make_path_resolver()

    def iter_entries(uri: str) -> Iterator[dict]:
        filesystem, path = resolve_path(uri)
        info = filesystem.get_file_info(path)
        for entry in (
            [info]
            if info.is_file
            else filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        ):
            is_dir = entry.type == fs.FileType.Directory
            if is_dir or (entry.is_file and entry.base_name.lower().endswith(suffix)):
                entry_uri = uri if info.is_file else f"{uri}/{entry.base_name}"
                yield {
                    "path": entry_uri,
                    "modified_ns": entry.mtime_ns,
                    "length": entry.size,
                    "is_folder": is_dir,
                }

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(list(iter_entries(uri)), arrow_schema)

    level_dfs = []
    dirs_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    while True:
        level_dfs.append(settle(dirs_df.mapInArrow(list_level, schema)))
        subdirs_df = level_dfs[-1].where("is_folder").select("path")
        if subdirs_df.isEmpty():
            return union_all(level_dfs).where(~F.col("is_folder")).drop("is_folder")
        dirs_df = repartition_before_explode(subdirs_df, "path")


def read_files(files_df: DataFrame) -> DataFrame:
    """Read each row's ``path`` into a ``content`` column, one file at a time. Missing files read as empty."""
    resolve_path = _make_path_resolver()

    def read_bytes(uri: str) -> bytes:
        filesystem, path = resolve_path(uri)
        try:
            with filesystem.open_input_file(path) as file:
                return file.read()
        except FileNotFoundError:
            return b""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, uri in enumerate(batch["path"].to_pylist()):
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([read_bytes(uri)], pa.binary())
                )

    return repartition_before_explode(files_df, "path").mapInArrow(
        read, f"{files_df.schema.toDDL()}, content binary"
    )


def _make_path_resolver() -> Callable[[str], tuple[fs.FileSystem, str]]:
    """Return a function that resolves an unescaped Hadoop URI to a PyArrow file system and a path within it."""
    fs_cache: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), rest
        authority, _, path = rest.removeprefix("//").partition("/")
        base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
        if base_uri not in fs_cache:
            fs_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, prefix = fs_cache[base_uri]
        return filesystem, f"{prefix}/{path}"

    return resolve_path
