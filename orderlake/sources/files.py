"""Hadoop FileSystem operations that PySpark does not expose. The file system is resolved from each path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or None if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path, without glob expansion."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily list the files at or under ``path``, recursively."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next().getPath().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file by renaming a temporary one. Return False if ``path`` already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory path under ``parent`` and delete the directory on exit."""
    staging_dir = f"{parent}/staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _resolve_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
