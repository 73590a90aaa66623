"""Versioned catalog files that map each lake table to its data directories. The highest version is current."""

import json
import threading
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderlake.sources import files
from orderlake.sources.layout import UNPARTITIONED, Layout

_PUBLISH_LOCK = threading.Lock()
# Catalog files per shard directory. Sharding avoids listing every file to find the latest version.
_SHELF = 1000


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table while this one was writing it. The job is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, layout, directories per partition, and bucket count per bucketed period."""

    schema_json: str = StructType().json()
    layout: Layout = UNPARTITIONED
    partitions: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


@dataclass(frozen=True)
class Catalog:
    """A lake snapshot: table metadata by name, plus job progress markers such as a stream's last micro-batch ID."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """Return the latest catalog under ``root``, or an empty one if nothing has been published."""
    shards = reversed(files.glob_paths(spark, f"{root}/_catalog/*"))
    latest_path = next(
        filter(
            None, (files.last_glob_match(spark, f"{shard}/*.json") for shard in shards)
        ),
        None,
    )
    if latest_path is None:
        return Catalog()
    content = json.loads(files.read_text(spark, latest_path))
    tables = {
        name: StoredTable(
            **{
                **entry,
                "layout": Layout(
                    tuple(entry["layout"]["key"]), entry["layout"]["period"]
                ),
            }
        )
        for name, entry in content["tables"].items()
    }
    return Catalog(content["number"], tables, content["marks"])


def publish_changes(
    spark: SparkSession,
    root: str,
    base: Catalog,
    changes: Mapping[str, StoredTable | None],
    marks: Mapping[str, int],
) -> None:
    """Commit ``changes`` as the next catalog version. A value of None drops the table.

    Raises ``ConcurrentWriteError`` if any of these tables changed since ``base``. Changes to other tables are allowed.
    """
    with _PUBLISH_LOCK:
        while True:
            current = read_catalog(spark, root)
            conflicts = sorted(
                name
                for name in changes
                if current.tables.get(name) != base.tables.get(name)
            )
            if conflicts:
                raise ConcurrentWriteError(
                    f"Another job has published {', '.join(conflicts)} meanwhile"
                )
            tables = {
                name: table
                for name, table in {**current.tables, **changes}.items()
                if table is not None
            }
            next_catalog = Catalog(
                current.number + 1, tables, {**current.marks, **marks}
            )
            path = f"{root}/_catalog/{next_catalog.number // _SHELF:09d}/{next_catalog.number:012d}.json"
            if files.create_file_atomically(
                spark, path, json.dumps(asdict(next_catalog)).encode()
            ):
                return
            if files.last_glob_match(spark, path) is None:
                raise OSError(f"Cannot create {path}")
