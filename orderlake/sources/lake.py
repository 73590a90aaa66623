"""Lake table storage with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one exists. Every write therefore goes to a new
directory, and a versioned catalog file maps each table to its directories. Creating the next catalog version publishes
all of a job's tables atomically. A job that fails a quality check or is interrupted never commits, so readers still see
the last good snapshot. Existing files under the root are never modified or deleted.

Every directory is plain Parquet with no merge on read. Updates are copy-on-write and rewrite only affected partitions.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.checkpoints import settle
from orderlake.operators.joins import bloom_anti_join, join_on, union_all
from orderlake.operators.parallel import is_large, run_concurrently
from orderlake.sources import files
from orderlake.sources.catalog import (
    Catalog,
    StoredTable,
    publish_changes,
    read_catalog,
)
from orderlake.sources.layout import (
    DEFAULT_PARTITION,
    UNPARTITIONED,
    Layout,
    partition_period,
)

# Maps a table name prefix to its layer directory under the root. Logs and work queues are stored under "control".
LAYERS = {
    "bronze": "bronze",
    "silver": "silver",
    "dim": "gold/dimensions",
    "fact": "gold/facts",
    "agg": "gold/aggregations",
    "report": "gold/reports",
}
_CONTROL_LAYER = "control"

# Target bucket size. Rewriting a partition larger than twice this size can trigger rebucketing of its period.
PARTITION_BYTES = 1 << 30
# A partition is compacted once appends have fragmented it into more than this many directories.
MAX_FOLDERS = 32

_VERSION_COLUMN = "lake_version"
_PARTITION_COLUMN = "lake_partition"


def index_table_name(table: str) -> str:
    """Return the name of the optional index that locates each key in ``table``. It is dropped along with ``table``."""
    return f"index_of_{table}"


class Lake:
    """The published tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def catalog(self) -> Catalog:
        """Return the latest published catalog."""
        return read_catalog(self.spark, self.root)

    def folder(self, table: str) -> str:
        """Return the directory that contains all versions of a table."""
        return f"{self.root}/{LAYERS.get(table.split('_')[0], _CONTROL_LAYER)}/{table}"

    def draft(self) -> "Draft":
        """Start a transaction on a consistent snapshot of the lake's current state."""
        return Draft(self)

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table. The DataFrame is unaffected by later commits."""
        return self.draft().read(table)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite and publish one table, and return a DataFrame backed by the written files."""
        draft = self.draft()
        written_df = draft.replace(table, rows)
        draft.publish()
        return written_df

    def unused_folders(self) -> list[str]:
        """List directories that no published table references: old versions and output of blocked or running jobs."""
        lake = Lake(self.spark, files.qualify_path(self.spark, self.root))
        referenced_dirs = {
            path for paths in lake.draft().folders().values() for path in paths
        }
        parent_dirs = {path.rpartition("/")[0] for path in referenced_dirs}
        patterns = [
            f"{lake.root}/{layer}/*/{_VERSION_COLUMN}=*"
            for layer in (*LAYERS.values(), _CONTROL_LAYER)
        ]
        versions = {
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, pattern)
        }
        subdirs = {
            path
            for parent in versions & parent_dirs
            for path in files.glob_paths(self.spark, f"{parent}/*=*")
        }
        return sorted((versions - parent_dirs | subdirs) - referenced_dirs)

    def compact(self, table: str) -> None:
        """Compact each partition fragmented by appends into a single directory."""
        draft = self.draft()
        draft.compact(table)
        draft.publish()


class Draft:
    """A lake transaction whose changes are invisible to other readers until ``publish``.

    Each change is written eagerly and returns the materialized rows, so downstream steps read files instead of
    recomputing them. Different tables may be modified from different threads.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._base = lake.catalog()
        self._tables = dict(self._base.tables)
        self._marks: dict[str, int] = {}

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self._tables

    def folders(self) -> dict[str, list[str]]:
        """Return the data directories of each table."""
        return {
            name: self._paths(name, table.partitions)
            for name, table in self._tables.items()
        }

    def mark(self, name: str) -> int:
        """Return the last published value of a progress marker, or -1 if it is unset."""
        return self._base.marks.get(name, -1)

    def set_mark(self, name: str, value: int) -> None:
        """Set a progress marker to be published atomically with this draft's tables."""
        self._marks[name] = value

    def fingerprint(self, table: str) -> int:
        """Return a checksum of the table's partition metadata, for change detection."""
        return zlib.crc32(repr(sorted(self._tables[table].partitions.items())).encode())

    def read(
        self,
        table: str,
        only: DataFrame | None = None,
        key: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table as a plain scan, including this draft's unpublished changes.

        If ``only`` is given, semi-join against it on ``key``, which defaults to all of its columns. ``only`` must
        include the columns of the table's layout, because it is also used for partition pruning.
        """
        if not self.has(table):
            raise LookupError(f"{table} has not been published under {self._lake.root}")
        entry = self._tables[table]
        if only is None:
            return self._scan(table, entry.partitions)
        key = key or only.columns
        return join_on(
            self._scan(table, _collect_partitions(only, entry)),
            only.select(*key),
            key,
            "left_semi",
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = UNPARTITIONED,
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Disable ``regroup`` if they are already clustered by period."""
        self.forget(table)
        return self._add(
            table,
            StoredTable(layout=layout),
            rows,
            regroup and layout.period is not None,
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently using ``replace``."""
        writes = [partial(self.replace, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._lake.spark, writes)))

    def append(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Append ``rows`` to the table, creating it with ``layout`` if it does not exist."""
        entry = self._tables.get(table, StoredTable(layout=layout))
        written_df = self._add(table, entry, rows, regroup=_is_partitioned(entry))
        self.compact(table, MAX_FOLDERS)
        return written_df

    def append_unseen(
        self, table: str, rows: DataFrame, layout: Layout, dedup_key: Sequence[str]
    ) -> DataFrame:
        """Append and return rows whose ``dedup_key``, which must include the layout key, is new to their partition."""
        if self.has(table):
            rows = settle(rows)
            existing_df = self.read(table, only=rows, key=layout.key)
            rows = join_on(rows, existing_df.select(*dedup_key), dedup_key, "left_anti")
        return self.append(table, rows, layout)

    def upsert(self, table: str, rows: DataFrame, layout: Layout) -> DataFrame:
        """Insert ``rows``, replacing all existing rows with a matching key."""
        if not self.has(table):
            return self.replace(table, rows, layout)
        rows = settle(rows)
        self.replace_groups({table: rows}, rows, layout)
        return rows

    def replace_groups(
        self, tables: Mapping[str, DataFrame], keys_df: DataFrame, layout: Layout
    ) -> None:
        """In each table, delete the existing rows whose key is in ``keys_df`` and insert the given rows.

        ``keys_df`` must list each key for every period where it has old or new rows. Keys with no new rows are deleted.
        """

        def replace_in_table(table: str, rows: DataFrame) -> None:
            def merge(existing_df: DataFrame) -> DataFrame:
                if is_large(existing_df):
                    return union_all(
                        [rows, bloom_anti_join(existing_df, keys_df, layout.key)]
                    )
                return union_all(
                    [
                        rows,
                        join_on(
                            existing_df,
                            keys_df.select(*layout.key),
                            layout.key,
                            "left_anti",
                        ),
                    ]
                )

            if not self.has(table):
                self.replace(table, rows, layout)
                return
            entry = self._tables[table]
            affected_partitions = (
                _collect_partitions(keys_df, entry)
                if entry.layout == layout
                else entry.partitions
            )
            self._rewrite(table, affected_partitions, layout, merge)

        run_concurrently(
            self._lake.spark,
            [partial(replace_in_table, table, df) for table, df in tables.items()],
        )

    def compact(self, table: str, max_folders: int = 1) -> None:
        """Compact each partition that has more than ``max_folders`` directories into a single directory."""
        entry = self._tables[table]
        if fragmented := [
            name for name, dirs in entry.partitions.items() if len(dirs) > max_folders
        ]:
            self._rewrite(table, fragmented, entry.layout, lambda df: df)

    def forget(self, table: str) -> None:
        """Drop a table and its index from the catalog without deleting their data files."""
        for name in (table, index_table_name(table)):
            self._tables.pop(name, None)

    def undo(self, tables: Iterable[str]) -> None:
        """Roll back this draft's changes to the given tables and their indexes."""
        snapshot = self._base.tables
        for table in tables:
            self.forget(table)
            self._tables |= {
                name: snapshot[name]
                for name in (table, index_table_name(table))
                if name in snapshot
            }

    def publish(self) -> None:
        """Commit all changes atomically."""
        snapshot = self._base.tables
        changed = [
            table
            for table in {*snapshot, *self._tables}
            if snapshot.get(table) != self._tables.get(table)
        ]
        changes = {table: self._tables.get(table) for table in changed}
        publish_changes(
            self._lake.spark, self._lake.root, self._base, changes, self._marks
        )

    def _rewrite(
        self,
        table: str,
        affected: Collection[str],
        layout: Layout,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions. An oversized partition can trigger rebucketing of its whole period."""
        entry = self._tables[table]
        buckets = {}
        if layout.key and layout.period == entry.layout.period:
            oversized = {
                partition_period(name)
                for name in affected
                if self._size(table, [name]) > 2 * PARTITION_BYTES
            }
            buckets = entry.buckets | {
                period: self._buckets_for(table, period) for period in oversized
            }
        to_rebucket = {
            period
            for period, count in buckets.items()
            if count != entry.buckets.get(period, 1)
        }
        to_rewrite = {
            name
            for name in entry.partitions
            if name in affected or partition_period(name) in to_rebucket
        }
        unchanged = {
            name: dirs
            for name, dirs in entry.partitions.items()
            if name not in to_rewrite
        }
        updated_df = transform(self._scan(table, to_rewrite))
        self._add(
            table,
            StoredTable(entry.schema_json, layout, unchanged, buckets),
            updated_df,
            regroup=True,
        )

    def _buckets_for(self, table: str, period: str) -> int:
        """Return the bucket count, raising it only if it more than doubles so a hot key can't keep forcing splits."""
        entry = self._tables[table]
        size_bytes = self._size(
            table,
            [name for name in entry.partitions if partition_period(name) == period],
        )
        required_count = math.ceil(size_bytes / PARTITION_BYTES)
        current_count = entry.buckets.get(period, 1)
        return required_count if required_count > 2 * current_count else current_count

    def _size(self, table: str, partitions: Iterable[str]) -> int:
        return sum(
            files.directory_size(self._lake.spark, path)
            for path in self._paths(table, partitions)
        )

    def _add(
        self, table: str, entry: StoredTable, rows: DataFrame, regroup: bool
    ) -> DataFrame:
        """Write ``rows`` to a directory unique to this attempt and register it, on top of ``entry``, as the table."""
        spark = self._lake.spark
        version = (
            f"{_VERSION_COLUMN}={self._base.number + 1:012d}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{self._lake.folder(table)}/{version}"
        output_df = rows.withColumn(
            _PARTITION_COLUMN, entry.layout.partition(entry.buckets)
        )
        if regroup:
            # AQE coalesces a small partition into one file and splits a large one across multiple tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if regroup or _is_partitioned(entry):
            output_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, *map(F.asc_nulls_last, entry.layout.key)
            )
        if _is_partitioned(entry):
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
            names = [
                subdir.rpartition("=")[2]
                for subdir in files.glob_paths(spark, f"{path}/{_PARTITION_COLUMN}=*")
            ]
            new_dirs = {name: f"{version}/{_PARTITION_COLUMN}={name}" for name in names}
        else:
            output_df.drop(_PARTITION_COLUMN).write.parquet(path)
            new_dirs = {DEFAULT_PARTITION: version}
        written_df = spark.read.schema(rows.schema).parquet(
            path, recursiveFileLookup=True
        )
        schema = StructType(
            [
                *written_df.schema,
                *[f for f in entry.schema if f.name not in written_df.columns],
            ]
        )
        updated = {
            name: [*entry.partitions.get(name, []), subdir]
            for name, subdir in new_dirs.items()
        }
        self._tables[table] = replace(
            entry, schema_json=schema.json(), partitions={**entry.partitions, **updated}
        )
        return written_df

    def _paths(self, table: str, partitions: Iterable[str]) -> list[str]:
        table_dir = self._lake.folder(table)
        partition_dirs = self._tables[table].partitions
        return [
            f"{table_dir}/{subdir}"
            for name in sorted(partitions)
            for subdir in partition_dirs.get(name, [])
        ]

    def _scan(self, table: str, partitions: Iterable[str]) -> DataFrame:
        return self._lake.spark.read.schema(self._tables[table].schema).parquet(
            *self._paths(table, partitions)
        )


def _is_partitioned(entry: StoredTable) -> bool:
    return entry.layout.period is not None or bool(entry.buckets)


def _collect_partitions(rows: DataFrame, entry: StoredTable) -> set[str]:
    if not _is_partitioned(entry):
        return {DEFAULT_PARTITION}
    return {
        name
        for (name,) in rows.select(entry.layout.partition(entry.buckets))
        .distinct()
        .collect()
    }
