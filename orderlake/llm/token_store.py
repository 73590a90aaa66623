"""Write a corpus as shards of raw token ids with a minimal perfect hash index, and read it back by key."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import lengths_to_offsets, find_key_runs, slice_batches
from orderlake.llm.columns import sanitize_text
from orderlake.llm.shipping import ship_package
from orderlake.llm.token_files import (
    MANIFEST,
    TokenStore,
    hash_keys,
    get_index_partition,
    open_unique_file,
    write_index_partition,
)
from orderlake.llm.tokenizing import Vocabulary, encoder_for
from orderlake.operators.checkpoints import staging
from orderlake.operators.joins import join_on
from orderlake.operators.parallel import repartition_before_explode
from orderlake.sources.files import (
    create_file_atomically,
    last_glob_match,
    qualify_path,
)

_KEY_SCHEMA = "doc_id long, occurrence long"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard long, offset long, n_tokens long"
_LISTING_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
_TOKENS_PER_READ = 1 << 20
# Range partitioning samples sort keys to the driver, so keep them small: a text prefix plus a hash of the full text.
_SORT_PREFIX_LENGTH = 16


def write_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
    keys_per_part: int = 1 << 18,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Each task streams one ``doc_id`` range into shards of about ``shard_tokens`` tokens. The index is then hash
    partitioned, with about ``keys_per_part`` keys per partition. Only one row per file is collected. The manifest lists
    only files from committed tasks, so failed and retried tasks leave nothing behind but orphan files.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Null ids sort first. Rows with
    a duplicate id are all stored, as occurrences 0, 1 and so on, ordered by text prefix and then by text hash. A skewed
    id is split across tasks like any other rows. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    dtype = encoder_for(vocabulary).dtype
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ValueError(
            f"The end id {end_id} does not fit ids of {dtype.itemsize} bytes"
        )
    folder = qualify_path(spark, folder)
    if last_glob_match(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")

    ship_package(spark)
    write = partial(
        _write_shards,
        vocabulary=vocabulary,
        folder=folder,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    with staging(spark) as stage:
        listing = stage(_sort_for_storage(documents).mapInArrow(write, _LISTING_SCHEMA))
        shard_metadata = _collect_shard_metadata(listing)
        _renumber_occurrences(listing, shard_metadata).write.parquet(
            f"{folder}/documents"
        )

    shard_offsets = accumulate((row["tokens"] for row in shard_metadata), initial=0)
    shards = {
        row["shard"]: (row["file"], offset)
        for row, offset in zip(shard_metadata, shard_offsets)
    }
    num_partitions = sum(row["keys"] for row in shard_metadata) // keys_per_part + 1
    store = TokenStore(
        folder,
        dtype.str,
        shards,
        _write_index(_read_listing(spark, folder).drop("file"), folder, num_partitions),
    )
    if not create_file_atomically(
        spark, f"{folder}/{MANIFEST}", store.manifest().encode()
    ):
        raise FileExistsError(f"Another run has finished a store in {folder}")
    return store


def read_tokens(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Look up ``keys`` (``doc_id``, ``occurrence``; all by default) in the index and read their token ids.

    Adds ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit
    integers. Keys missing from the store are dropped. Reads of nearby documents are coalesced.
    """
    ship_package(spark)
    store = TokenStore.open(qualify_path(spark, folder))
    lookup_keys = _read_listing(spark, store.folder) if keys is None else keys
    lookup_keys = lookup_keys.select(
        F.col("doc_id").cast("long"), F.col("occurrence").cast("long")
    ).fillna({"occurrence": 0})
    partitioned_keys = (
        _with_index_partition(lookup_keys, len(store.index_files))
        .repartition("part")
        .sortWithinPartitions("part")
    )
    locations = partitioned_keys.mapInArrow(
        partial(_look_up, store=store), _LOCATION_SCHEMA
    )
    bucketed = locations.withColumn(
        "stretch", F.floor(F.col("offset") / _TOKENS_PER_READ)
    )
    sorted_locations = repartition_before_explode(
        bucketed, "shard", "stretch"
    ).sortWithinPartitions("shard", "offset")
    return sorted_locations.mapInArrow(
        partial(_read_token_ids, store=store),
        f"{_KEY_SCHEMA}, start long, n_tokens long, ids binary",
    )


def _read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_LISTING_SCHEMA).parquet(f"{folder}/documents")


def _sort_for_storage(documents: DataFrame) -> DataFrame:
    """Range partition and sort by id. An id may span partitions; the source partition id orders exact duplicates."""
    text = sanitize_text()
    tiebreaker = F.struct(
        F.left(text, F.lit(_SORT_PREFIX_LENGTH)),
        F.xxhash64(text),
        F.spark_partition_id(),
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), tiebreaker.alias("tie")
    )
    return (
        texts.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )


def _collect_shard_metadata(listing: DataFrame) -> list[Row]:
    """Collect one row per shard, in order: ``file``, ``tokens`` and ``keys`` counts, and ``first`` and ``last`` key."""
    key = F.struct("doc_id", "occurrence")
    shard_metadata = listing.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("tokens"),
        F.count("*").alias("keys"),
        F.min_by(key, "offset").alias("first"),
        F.max_by(key, "offset").alias("last"),
    )
    return sorted(shard_metadata.collect(), key=itemgetter("shard"))


def _renumber_occurrences(
    listing: DataFrame, shard_metadata: Sequence[Row]
) -> DataFrame:
    """Make per-shard occurrence numbers global: offset each shard's first id by its row count in earlier shards."""
    offsets, last_id, running_count = [], None, 0
    for row in shard_metadata:
        first_id = row["first"]["doc_id"]
        prior_count = running_count if first_id == last_id else 0
        if prior_count:
            offsets.append((row["shard"], first_id, prior_count))
        last_id, occurrence = row["last"]
        running_count = occurrence + 1 + (prior_count if last_id == first_id else 0)
    if not offsets:
        return listing
    offsets_df = listing.sparkSession.createDataFrame(
        offsets, "shard long, doc_id long, earlier long"
    )
    joined = join_on(listing, F.broadcast(offsets_df), ["shard", "doc_id"], "left")
    return joined.withColumn(
        "occurrence", F.col("occurrence") + F.coalesce("earlier", F.lit(0))
    ).drop("earlier")


def _hash_row_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return hash_keys(rows["doc_id"], rows["occurrence"].to_numpy())


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize documents and yield chunks of (task-local shard number, document ids, lengths, tokens)."""
    encoder, total_tokens = encoder_for(vocabulary), 0
    for batch in slice_batches(batches, "text"):
        tokens, offsets = encoder.encode(batch["text"])
        tokens = np.insert(tokens, offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)
        shards = (total_tokens + offsets[:-1]) // shard_tokens
        for start, end in find_key_runs(shards):
            yield int(shards[start]), batch["doc_id"][start:end], lengths[
                start:end
            ], tokens[offsets[start] : offsets[end]]
        total_tokens += len(tokens)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    folder: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for shard_number, chunks in groupby(
        _encode_batches(batches, vocabulary, end_id, shard_tokens), itemgetter(0)
    ):
        name, file = open_unique_file(
            folder, f"tokens-{partition_id:06d}-{shard_number:04d}", "bin"
        )
        last_id, occurrence = None, -1
        with file:
            for _, doc_ids, lengths, tokens in chunks:
                occurrences = []
                for doc_id in doc_ids.to_pylist():
                    last_id, occurrence = doc_id, (
                        occurrence + 1 if doc_id == last_id else 0
                    )
                    occurrences.append(occurrence)
                offsets = (
                    file.tell() // tokens.itemsize + lengths_to_offsets(lengths)[:-1]
                )
                file.write(tokens.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "occurrence": occurrences,
                        "shard": np.full(
                            len(lengths), partition_id << 32 | shard_number
                        ),
                        "offset": offsets,
                        "n_tokens": lengths,
                        "file": pa.repeat(name, len(lengths)),
                    }
                )


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    def add_partition_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "part",
                pa.array(get_index_partition(_hash_row_keys(batch), num_partitions)),
            )

    return keys.mapInArrow(add_partition_id, f"{keys.schema.toDDL()}, part long")


def _write_index(
    locations: DataFrame, folder: str, num_partitions: int
) -> list[str | None]:
    def write_partition(rows: pa.Table) -> pa.Table:
        partition_id = rows["part"][0].as_py()
        return pa.table(
            {
                "part": [partition_id],
                "file": [
                    write_index_partition(
                        folder, partition_id, _hash_row_keys(rows), rows
                    )
                ],
            }
        )

    files = dict(
        _with_index_partition(locations, num_partitions)
        .groupBy("part")
        .applyInArrow(write_partition, "part long, file string")
        .collect()
    )
    return [files.get(partition_id) for partition_id in range(num_partitions)]


def _look_up(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, slots = store.locate(_hash_row_keys(batch))
        locations = {name: slots[name] for name in ("shard", "offset", "n_tokens")}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "occurrence": batch["occurrence"], **locations}
        ).filter(found)


def _read_token_ids(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in find_key_runs(
            batch["shard"].to_numpy(), batch["stretch"].to_numpy()
        ):
            rows = batch.slice(start, end - start)
            shard = rows["shard"][0].as_py()
            offsets = rows["offset"].to_numpy()
            doc_starts = offsets - offsets[0]
            doc_ends = doc_starts + rows["n_tokens"].to_numpy()
            tokens = store.read(shard, offsets[0], doc_ends[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "occurrence": rows["occurrence"],
                    "start": store.shards[shard][1] + offsets,
                    "n_tokens": rows["n_tokens"],
                    "ids": [
                        tokens[doc_start:doc_end].tobytes()
                        for doc_start, doc_end in zip(doc_starts, doc_ends)
                    ],
                }
            )
