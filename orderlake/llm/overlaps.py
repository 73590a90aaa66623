"""Executor-side kernels of the Jaccard join. A tile is a pair of size-bounded blocks that may contain similar sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

PARTIAL_OVERLAPS_SCHEMA = "left long, right long, overlaps binary"
EDGES_SCHEMA = "set_id long, root long, n_links long"

_COLUMNS_PER_CHUNK = 4096
_BYTES_PER_BATCH = 4 << 20


def partial_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a matrix of shared shingle counts between the left and right sets for each tile and fragment."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        left_blocks, right_blocks = (
            zip(batch[side].to_pylist(), _iter_segments(batch, side))
            for side in ("left", "right")
        )
        for (left, left_segments), (right, right_segments) in zip(
            left_blocks, right_blocks
        ):
            overlaps = _count_shared_shingles(left_segments, right_segments).tobytes()
            rows.append({"left": left, "right": right, "overlaps": overlaps})
            buffered_bytes += len(overlaps) + 256
            if buffered_bytes > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def tile_links(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Sum each pair's partial overlaps and link the pairs that meet the Jaccard threshold.

    Emits one row per linked set instead of one per pair. The row holds the number of documents the set links to in the
    tile and the smallest set id reachable within the tile, which preserves the connected components.
    """
    for batch in batches:
        edge_arrays = []
        tiles = zip(
            batch["left"],
            batch["right"],
            _iter_members(batch, "left"),
            _iter_members(batch, "right"),
            batch["partials"],
        )
        for (
            left,
            right,
            (left_ids, left_sizes, left_copies),
            (right_ids, right_sizes, right_copies),
            partials,
        ) in tiles:
            intersection = sum(
                np.frombuffer(buffer, "<i4").astype(np.int64)
                for buffer in partials.as_py()
            ).reshape(len(left_ids), -1)
            union = left_sizes[:, None] + right_sizes - intersection
            adjacency = (
                threshold.denominator * intersection >= threshold.numerator * union
            ) & (left_ids[:, None] != right_ids)
            if left == right:
                adjacency = np.triu(adjacency)
            left_roots, right_roots = _propagate_min_labels(
                adjacency, left_ids, right_ids
            )
            edge_arrays.append(
                np.array([left_ids, left_roots, adjacency @ right_copies])
            )
            edge_arrays.append(
                np.array([right_ids, right_roots, left_copies @ adjacency])
            )
        if edge_arrays:
            edges = np.hstack(edge_arrays)
            yield pa.record_batch(
                list(edges[:, edges[2] > 0]), names=["set_id", "root", "n_links"]
            )


_Segments = tuple[int, np.ndarray, np.ndarray]


def _iter_segments(batch: pa.RecordBatch, side: str) -> Iterator[_Segments]:
    """Yield each row's block size, plus the in-block set index and the hash of every shingle in the fragment."""
    segments = batch[f"{side}_segments"]
    shingles = segments.values.field("shingles")
    shingle_offsets = shingles.offsets.to_numpy()
    set_indices = np.repeat(
        segments.values.field("place").to_numpy(), np.diff(shingle_offsets)
    )
    hashes = shingles.values.to_numpy()
    row_offsets = shingle_offsets[segments.offsets.to_numpy()].tolist()
    for block_size, start, end in zip(
        batch[f"{side}_count"].to_pylist(), row_offsets, row_offsets[1:]
    ):
        yield block_size, set_indices[start:end], hashes[start:end]


def _iter_members(batch: pa.RecordBatch, side: str) -> Iterator[np.ndarray]:
    members = batch[f"{side}_members"]
    fields = np.array(
        [
            members.values.field(name).to_numpy()
            for name in ("set_id", "n_shingles", "copies")
        ]
    )
    offsets = members.offsets.to_pylist()
    return (fields[:, start:end] for start, end in zip(offsets, offsets[1:]))


def _count_shared_shingles(left: _Segments, right: _Segments) -> np.ndarray:
    """Multiply the left and right incidence matrices in bounded chunks of distinct shingles."""
    (n_left, left_indices, left_hashes), (n_right, right_indices, right_hashes) = (
        left,
        right,
    )
    unique_hashes, columns = np.unique(
        np.concatenate([left_hashes, right_hashes]), return_inverse=True
    )
    rows = np.concatenate([left_indices, n_left + right_indices])
    counts = np.zeros((n_left, n_right), "<i4")
    for start in range(0, len(unique_hashes), _COLUMNS_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros(
            (n_left + n_right, min(_COLUMNS_PER_CHUNK, len(unique_hashes) - start)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int32)
    return counts


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        previous_left = left
        left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (previous_left == left).all():
            return left, right
