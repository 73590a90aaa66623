"""Near-duplicate detection for strings within edit distance 2, using signature blocking to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.shapes import explode_rows, alias_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.joins import join_on, union_all
from orderlake.operators.parallel import repartition_before_explode

MAX_EDITS = 2

# Strings up to this length use character-level signatures. Longer ones use chunk-level signatures to bound the
# number of signatures per string.
SHORT_TEXT_LENGTH = 80
_NUM_CHUNKS = 24
# Chunk-signature blocks larger than this are blocked again on their masked chunks instead of being paired directly.
LARGE_BLOCK_THRESHOLD = 16


def near_duplicates(df: DataFrame, text_col: str) -> DataFrame:
    """Find all pairs of rows whose ``text_col`` values have a Levenshtein distance of at most 2.

    Input rows must be distinct. The result has the two rows as structs ``a`` and ``b``, with ``a < b``, and their
    ``edit_distance``. There are no false negatives.
    """
    rows = df.select(
        F.xxhash64(*df.columns).alias("id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    rows = settle(rows)
    candidates = settle(candidate_pairs(rows.select("id", "text")))
    return (
        candidates.join(rows.toDF("id_1", "text_1", "row_1"), "id_1")
        .join(rows.toDF("id_2", "text_2", "row_2"), "id_2")
        .select(
            F.least("row_1", "row_2").alias("a"),
            F.greatest("row_1", "row_2").alias("b"),
            F.levenshtein("text_1", "text_2", MAX_EDITS).alias("edit_distance"),
        )
        .filter(F.col("edit_distance") >= 0)
    )


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Generate candidate pairs ``id_1 < id_2`` that may be within two edits, from ``id`` and ``text`` columns.

    Short strings share a block if they match on all but two characters, and long ones if they match on all but two of
    24 chunks. Oversized blocks, caused for example by a long common suffix, are blocked again on just those two
    chunks. Each iteration shrinks the strings about 12x, so the loop terminates quickly.
    """
    pending = texts.withColumn("crowd", F.lit(0).cast("long"))
    signature_dfs = []
    while True:
        # Signatures multiply the row count by about 500, which Spark cannot estimate. Repartition first, and hint
        # sort-merge joins so the planner does not broadcast a side whose size it underestimates.
        pending = settle(repartition_before_explode(pending, "id", "crowd"))
        signature_dfs.append(
            _deletion_signatures(
                pending.filter(F.length("text") <= SHORT_TEXT_LENGTH + MAX_EDITS)
            )
        )
        long_texts = pending.filter(F.length("text") > SHORT_TEXT_LENGTH)
        if long_texts.isEmpty():
            break
        chunked = _chunk_signatures(long_texts).hint("merge")
        blocks = settle(_shared_signatures(chunked))
        signature_dfs.append(
            chunked.join(
                blocks.filter(F.col("texts") <= LARGE_BLOCK_THRESHOLD), "signature"
            ).select("id", "signature")
        )
        pending = _strip_common_affixes(
            join_on(
                chunked,
                blocks.filter(F.col("texts") > LARGE_BLOCK_THRESHOLD),
                ["signature"],
            )
        )
    signatures = (
        union_all(signature_dfs).repartition("signature").distinct().hint("merge")
    )
    return (
        signatures.toDF("id_1", "signature")
        .join(signatures.toDF("id_2", "signature"), "signature")
        .filter(F.col("id_1") < F.col("id_2"))
        .select("id_1", "id_2")
        .distinct()
    )


def _shared_signatures(chunked: DataFrame) -> DataFrame:
    """Return signatures shared by multiple strings, with the common prefix and suffix lengths of the masked text."""

    def common_prefix_length(column: Column) -> Column:
        matches = F.zip_with(
            F.split(F.min(column), ""),
            F.split(F.max(column), ""),
            lambda a, b: a.eqNullSafe(b),
        )
        return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")

    text = F.col("text")
    min_length = F.min(F.length("text"))
    prefix_length = F.least(common_prefix_length(text), min_length)
    suffix_length = F.least(
        common_prefix_length(F.reverse(text)), min_length - prefix_length
    )
    aggs = {
        "texts": F.count("*"),
        "head": prefix_length,
        "tail": suffix_length,
        "several": F.min("id") < F.max("id"),
    }
    return chunked.groupBy("signature").agg(*alias_columns(aggs)).filter("several")


def _strip_common_affixes(large_blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, then deduplicate blocks with identical remaining contents."""
    stripped_text = _slice_text(
        "text", F.col("head"), F.length("text") - F.col("tail")
    ).alias("text")
    stripped = settle(large_blocks.select("signature", "id", stripped_text).distinct())
    block_hashes = stripped.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("id", "text")).alias("crowd")
    )
    return join_on(stripped, block_hashes, ["signature"]).drop("signature").distinct()


def _slice_text(text_col: str, start: Column, end: Column) -> Column:
    """Return the substring of ``text_col`` from ``start`` (0-based) to ``end`` (exclusive)."""
    return F.substring(text_col, start + 1, end - start)


def _deletion_signatures(df: DataFrame) -> DataFrame:
    """Hash every variant with up to two characters deleted. Strings within two edits share at least one signature.

    Deleting past the end of a string is a no-op, which produces the variants with one or zero deletions.
    """

    def delete_char(text_col: str, position: Column) -> Column:
        return F.concat(
            F.substring(text_col, 1, position), F.substr(text_col, position + 2)
        )

    first, second = F.col("first"), F.col("second")
    return (
        df.select(
            "id",
            "crowd",
            "text",
            F.explode(F.sequence(F.lit(0), F.length("text"))).alias("first"),
        )
        .select("id", "crowd", "first", delete_char("text", first).alias("rest"))
        .select(
            "id",
            "crowd",
            "rest",
            F.explode(F.sequence(first, F.length("rest"))).alias("second"),
        )
        .select(
            "id", F.xxhash64("crowd", delete_char("rest", second)).alias("signature")
        )
    )


def _chunk_signatures(df: DataFrame) -> DataFrame:
    """Mask each pair of chunks, returning a hash of the rest as ``signature`` and the masked chunks as ``text``.

    Two edits affect at most two chunks of the shorter string and only shift the others. Each string is therefore also
    split using the boundaries of strings up to two characters shorter, for every length change of the masked chunks.
    """
    length_deltas = [(0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2)]
    delta_rows = explode_rows(
        {"grown_1": F.lit(d1), "grown_2": F.lit(d2)} for d1, d2 in length_deltas
    )
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("grown_1")
    total_delta = first_delta + F.col("grown_2")
    length = F.length("text") - total_delta

    def chunk_start(chunk_index: Column) -> Column:
        return F.floor(chunk_index.cast("long") * length / _NUM_CHUNKS).cast("int")

    unmasked = [
        _slice_text("text", F.lit(0), chunk_start(first)),
        _slice_text(
            "text",
            chunk_start(first + 1) + first_delta,
            chunk_start(second) + first_delta,
        ),
        _slice_text("text", chunk_start(second + 1) + total_delta, F.length("text")),
    ]
    masked = F.concat(
        _slice_text("text", chunk_start(first), chunk_start(first + 1) + first_delta),
        _slice_text(
            "text",
            chunk_start(second) + first_delta,
            chunk_start(second + 1) + total_delta,
        ),
    )
    return (
        df.select("id", "crowd", "text", delta_rows)
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(_NUM_CHUNKS - 2))))
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(_NUM_CHUNKS - 1))))
        .select(
            "id",
            F.xxhash64("crowd", length, first, second, *unmasked).alias("signature"),
            masked.alias("text"),
        )
    )
