"""Token store file format and constant-time document lookup, with or without Spark.

    tokens-*.bin    shards of raw little-endian token ids with no metadata; a document never spans two shards
    index-*.mph     one index partition: header length, serialized hash function, and a ``SLOT_DTYPE`` record per key
    documents/      Parquet listing of the keys, since a perfect hash does not store them
    manifest.json   the token dtype and the committed shards and index partitions; written last

A key is a ``doc_id`` and an ``occurrence``, the zero-based row number among rows with the same id.
"""

import uuid
from dataclasses import dataclass, field
from json import dumps, loads

import numpy as np
import pyarrow as pa
from pyarrow import fs

from orderlake.llm.batches import find_key_runs, splitmix64
from orderlake.llm.perfect_hash import PerfectHash

MANIFEST = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)


def hash_keys(doc_ids: pa.Array, occurrences: np.ndarray) -> np.ndarray:
    """Hash each key to a unique pair: a hash that selects the index partition, and a fingerprint that is stored."""
    tags = 2 * occurrences.astype(np.uint64) + doc_ids.is_null().to_numpy(
        zero_copy_only=False
    )
    hashes = splitmix64(
        doc_ids.fill_null(0).to_numpy().astype(np.uint64)
        + splitmix64(tags + np.uint64(1))
    )
    return np.column_stack([hashes, splitmix64(hashes + tags)])


def get_index_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the index partition id of each hashed key."""
    return (keys[:, 0] % np.uint64(num_partitions)).astype(np.int64)


def open_unique_file(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a uniquely named output file, so that retried or speculative tasks never overwrite each other."""
    name = f"{stem}-{uuid.uuid4().hex}.{suffix}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(f"{path}/{name}")


def write_index_partition(
    folder: str, partition_id: int, keys: np.ndarray, locations: pa.Table
) -> str:
    """Write the ``shard``, ``offset`` and ``n_tokens`` of each hashed key, and return the file name."""
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["fingerprint"][slot_indices] = keys[:, 1]
    for column in SLOT_DTYPE.names[1:]:
        slots[column][slot_indices] = locations[column].to_numpy()
    header = perfect_hash.to_bytes()
    name, file = open_unique_file(folder, f"index-{partition_id:06d}", "mph")
    with file:
        file.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
    return name


@dataclass
class TokenStore:
    """A committed token store. ``shards`` maps each shard id to its file name and global token offset."""

    folder: str
    dtype: str
    shards: dict[int, tuple[str, int]]
    index_files: list[str | None]
    _functions: dict[int, tuple[PerfectHash, int]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Read the manifest in ``folder``, an absolute path or a URI."""
        with _open(folder, MANIFEST) as file:
            manifest = loads(file.read())
        shards = {
            shard_id: (name, start) for shard_id, name, start in manifest["shards"]
        }
        return cls(folder, manifest["dtype"], shards, manifest["index_files"])

    def manifest(self) -> str:
        """Serialize the manifest to the JSON that ``open`` reads."""
        shards = [(shard_id, *shard) for shard_id, shard in self.shards.items()]
        return dumps(
            {"dtype": self.dtype, "shards": shards, "index_files": self.index_files}
        )

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        (found,), (slot,) = self.locate(
            hash_keys(pa.array([doc_id], pa.int64()), np.array([occurrence]))
        )
        return (
            self.read(slot["shard"], slot["offset"], slot["n_tokens"])
            if found
            else None
        )

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a found mask and the slot of each hashed key. Consecutive keys in one partition share a read."""
        found = np.zeros(len(keys), bool)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        partition_ids = get_index_partition(keys, len(self.index_files))
        for start, end in find_key_runs(partition_ids):
            if self.index_files[partition_ids[start]]:
                row_indices, candidate_slots = self._probe(
                    int(partition_ids[start]), keys[start:end]
                )
                found[start + row_indices], slots[start + row_indices] = (
                    True,
                    candidate_slots,
                )
        return found & (slots["fingerprint"] == keys[:, 1]), slots

    def read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        """Read ``n_tokens`` token ids from a shard, starting at token ``offset``."""
        itemsize = np.dtype(self.dtype).itemsize
        with _open(self.folder, self.shards[shard][0]) as file:
            return np.frombuffer(
                file.read_at(n_tokens * itemsize, offset * itemsize),
                self.dtype,
                n_tokens,
            )

    def _probe(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        with _open(self.folder, self.index_files[partition_id]) as file:
            if partition_id not in self._functions:
                header_size = int.from_bytes(file.read_at(8, 0), "little")
                self._functions[partition_id] = (
                    PerfectHash.from_bytes(file.read_at(header_size, 8)),
                    8 + header_size,
                )
            perfect_hash, slots_offset = self._functions[partition_id]
            slot_indices = perfect_hash.slots(keys)
            row_indices = np.flatnonzero(slot_indices >= 0)
            if not len(row_indices):
                return row_indices, np.zeros(0, SLOT_DTYPE)
            low = slot_indices[row_indices].min()
            high = slot_indices[row_indices].max() + 1
            content = file.read_at(
                (high - low) * SLOT_DTYPE.itemsize,
                slots_offset + low * SLOT_DTYPE.itemsize,
            )
        return (
            row_indices,
            np.frombuffer(content, SLOT_DTYPE)[slot_indices[row_indices] - low],
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")
