"""An exact Jaccard self-join of word n-gram sets using vertical partitioning (based on Rong et al., ICDE 2017).

1. Deduplicate identical sets, and prune sets with too many unshared shingles to reach the threshold.
2. Order the remaining shingles globally by ascending frequency, and range-partition that order into fragments.
3. Pack sets into bounded blocks. A tile is a pair of blocks that passes the prefix and length filters.
4. Count partial overlaps, with one row per tile and fragment.
5. Sum the partial overlaps for each pair, and compute connected components over the resulting edges.

No step introduces false negatives. Frequent shingles are only counted and joined, never collected into posting lists,
and a large cluster of near-duplicates is spread over many tiles.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import to_list_array, map_texts
from orderlake.llm.columns import keep_rows_by_key, row_key
from orderlake.llm.overlaps import (
    EDGES_SCHEMA,
    PARTIAL_OVERLAPS_SCHEMA,
    partial_overlaps,
    tile_links,
)
from orderlake.llm.shingles import shingle_sets
from orderlake.operators.checkpoints import Stage, settle, staging
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_on, skew_aware_left_join

# Target number of sets per block. A block holds fewer if their combined size exceeds BLOCK_SHINGLES.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 18
# Extra fraction of the hash range to probe for unshared shingles, beyond the (1 - threshold) that a match allows.
_PROBE_MARGIN = Fraction(1, 10)


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    fragments: int = 4,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other rows it matches), ``row_key``, and ``representative`` (whether it has the smallest
    key in its component). Shingles are compared by their 64-bit hashes.

    Null, empty and blank texts have no shingles and match nothing; long texts are not truncated. The threshold is
    inclusive. There is one output row per input row: duplicate rows match each other, and rows with null ids match
    normally but are ignored when choosing the component id. Empty input gives an empty result.
    """
    min_jaccard = Fraction(str(threshold)).limit_denominator(1_000_000)
    if not 0 < min_jaccard <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = documents.select(row_key(), "text")
    with staging(documents.sparkSession) as stage:
        sketches = stage(
            _build_sketches(texts, width, min_jaccard).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        sets = stage(_deduplicate_sets(sketches))
        candidates = texts.join(
            _filter_candidate_sets(sketches, sets, min_jaccard), "row_key"
        ).dropDuplicates(["row_key"])
        shingled = map_texts(
            candidates,
            lambda batch: [to_list_array(shingle_sets(batch, width))],
            "shingles array<long>",
        )
        ranked_sets = stage(
            _rank_shingles(stage(shingled.drop("row_key")), min_jaccard)
        )
        edges = stage(
            _find_similarity_edges(
                ranked_sets, min_jaccard, fragments, block_sets, stage
            )
        )
        return settle(_assign_components(sketches, sets, edges, stage))


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep one document per component, with all its columns. ``kwargs`` are passed to ``jaccard_components``."""
    return keep_rows_by_key(
        documents,
        jaccard_components(documents, **kwargs).filter("representative"),
        once=True,
    )


def _meets_threshold(overlap: Column, size_col: str, min_jaccard: Fraction) -> Column:
    return overlap * min_jaccard.denominator >= F.col(size_col) * min_jaccard.numerator


def _build_sketches(texts: DataFrame, width: int, min_jaccard: Fraction) -> DataFrame:
    """Compute each shingle set's size, digest and ``probe`` (its shingles in the lowest part of the hash range)."""
    max_probe_hash = int(min(1 - min_jaccard + _PROBE_MARGIN, 1) * (2**64 - 1)) - 2**63

    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch, width)
        return [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            to_list_array(
                [
                    shingles[: shingles.searchsorted(np.int64(max_probe_hash), "right")]
                    for shingles in sets
                ]
            ),
        ]

    return map_texts(
        texts, sketch_batch, "n_shingles long, digest binary, probe array<long>"
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row").alias("set_id"),
            F.count("*").alias("copies"),
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
        )
    )


def _filter_candidate_sets(
    sketches: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the sets that can still reach the threshold after discounting probe shingles found in no other set."""
    probes = sketches.select(F.col("row").alias("set_id"), "probe").join(
        sets, "set_id", "left_semi"
    )
    postings = probes.select("set_id", F.explode("probe").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("sets")
    )
    unshared = (
        shingle_counts.filter(F.col("sets") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    candidates = sets.join(unshared, "set_id", "left").filter(
        _meets_threshold(max_overlap, "n_shingles", min_jaccard)
    )
    return candidates.select("row_key", "set_id", "n_shingles", "copies")


def _rank_shingles(shingled: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Encode each set's shared shingles as ascending ``ranks``, dropping sets with too few to reach the threshold.

    A rank packs the log2 of the shingle's set frequency into the high bits, followed by its truncated hash.
    """
    postings = shingled.select("set_id", F.explode("shingles").alias("shingle"))
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    rank = F.shiftleft(
        F.least(F.floor(F.log2("sets")), F.lit(31)), 58
    ) + F.shiftrightunsigned("shingle", 6)
    by_set = join_on(postings, shared, ["shingle"]).groupBy("set_id")
    ranks = by_set.agg(F.sort_array(F.collect_list(rank)).alias("ranks"))
    ranked_sets = shingled.drop("shingles").join(ranks, "set_id")
    return ranked_sets.filter(
        _meets_threshold(F.size("ranks").cast("long"), "n_shingles", min_jaccard)
    )


def _build_prefix_index(ranked_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build the prefix-filter index, with one row per set and prefix rank.

    ``anchor`` is the smallest set id with that rank in its prefix. The shingles remaining from that position bound the
    overlap, and therefore the size of a matching set; ``reach`` is that maximum size.
    """
    size = F.col("n_shingles")
    min_overlap = F.ceil(size * min_jaccard.numerator / min_jaccard.denominator)
    prefix = F.slice("ranks", 1, (F.size("ranks") - min_overlap + 1).cast("int"))
    entries = ranked_sets.select(
        "set_id",
        size,
        F.size("ranks").alias("shared"),
        F.posexplode(prefix).alias("at", "rank"),
    )
    n_remaining = (F.col("shared") - F.col("at")).cast("long")
    max_match_size = (
        F.floor(
            n_remaining
            * (min_jaccard.numerator + min_jaccard.denominator)
            / min_jaccard.numerator
        )
        - size
    )
    entries = entries.select("rank", "set_id", size, max_match_size.alias("reach"))
    rank_stats = entries.groupBy("rank").agg(
        F.count("*").alias("sets"),
        F.min("set_id").alias("anchor"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("widest"),
    )
    candidates = join_on(entries, rank_stats.filter(F.col("sets") > 1), ["rank"])
    candidates = candidates.filter(
        (F.col("smallest") <= F.col("reach")) & (size <= F.col("widest"))
    )
    return candidates.select("rank", "set_id", size, "reach", "anchor")


def _blocks(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set a ``block``, its index in that block (``place``) and the block's size (``count``).

    Sets are grouped by anchor, and each group is salted into as many blocks as its set count and sizes require.
    """
    set_anchors = prefixes.groupBy("set_id", "n_shingles").agg(
        F.min("anchor").alias("anchor")
    )
    set_weight = F.greatest(F.col("n_shingles"), F.lit(BLOCK_SHINGLES // block_sets))
    salt_counts = set_anchors.groupBy("anchor").agg(
        F.ceil(F.sum(set_weight) / BLOCK_SHINGLES).alias("salts")
    )
    block_window = Window.partitionBy("anchor", F.pmod(F.xxhash64("set_id"), "salts"))
    return join_on(set_anchors, salt_counts, ["anchor"]).select(
        "set_id",
        F.min("set_id").over(block_window).alias("block"),
        (F.row_number().over(block_window.orderBy("set_id")) - 1).alias("place"),
        F.count("*").over(block_window).alias("count"),
    )


def _alias_tile_side(blocks: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Rename ``block`` to ``side`` and prefix the other columns with it, except for ``join_keys``."""
    renames = {
        name: f"{side}_{name}" for name in blocks.columns if name not in join_keys
    }
    return blocks.withColumnsRenamed(renames | {"block": side})


def _find_candidate_tiles(prefixes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``left <= right``) that share a prefix rank and pass the length filter at that rank."""
    entries = prefixes.join(blocks, "set_id").groupBy("rank", "block")
    entries = entries.agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("widest")
    )
    length_filter = (F.col("left_smallest") <= F.col("right_widest")) & (
        F.col("right_smallest") <= F.col("left_widest")
    )
    block_pairs = join_on(
        _alias_tile_side(entries, "left", "rank"),
        _alias_tile_side(entries, "right", "rank"),
        ["rank"],
    )
    return (
        block_pairs.filter((F.col("left") <= F.col("right")) & length_filter)
        .select("left", "right")
        .distinct()
    )


def _build_segments(members: DataFrame, fragments: int) -> DataFrame:
    """Split each set's ranks into segments, grouped by block and fragment. Quantile pivots balance the fragments."""
    ranks = members.select(F.explode("ranks").alias("rank"))
    quantiles = ranks.approxQuantile(
        "rank", [i / fragments for i in range(fragments)], 0.02
    )[1:]
    pivots = sorted(
        {-1, 2**63 - 1, *(min(int(quantile), 2**63 - 1) for quantile in quantiles)}
    )

    def filter_ranks(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

    fragment_cols = F.posexplode(F.array(*map(filter_ranks, pivots, pivots[1:]))).alias(
        "fragment", "shingles"
    )
    set_segments = members.select("block", "count", "place", fragment_cols).filter(
        F.size("shingles") > 0
    )
    segments = F.collect_list(F.struct("place", "shingles")).alias("segments")
    return set_segments.groupBy("block", "count", "fragment").agg(segments)


def _find_similarity_edges(
    ranked_sets: DataFrame,
    min_jaccard: Fraction,
    fragments: int,
    block_sets: int,
    stage: Stage,
) -> DataFrame:
    prefixes = stage(_build_prefix_index(ranked_sets, min_jaccard))
    members = stage(ranked_sets.join(_blocks(prefixes, block_sets), "set_id"))
    segments = _build_segments(members, fragments)
    partials = (
        _find_candidate_tiles(prefixes, members.select("set_id", "block"))
        .join(_alias_tile_side(segments, "left", "fragment"), "left")
        .join(_alias_tile_side(segments, "right", "fragment"), ["right", "fragment"])
        .mapInArrow(partial_overlaps, PARTIAL_OVERLAPS_SCHEMA)
    )
    tiles = partials.groupBy("left", "right").agg(
        F.collect_list("overlaps").alias("partials")
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("set_id", "n_shingles", "copies"))
    ).alias("members")
    blocks = members.groupBy("block").agg(sorted_members)
    tiles = tiles.join(_alias_tile_side(blocks, "left"), "left").join(
        _alias_tile_side(blocks, "right"), "right"
    )
    return tiles.mapInArrow(partial(tile_links, threshold=min_jaccard), EDGES_SCHEMA)


def _assign_components(
    sketches: DataFrame, sets: DataFrame, edges: DataFrame, stage: Stage
) -> DataFrame:
    """Label each row with its connected component.

    Uses skew-aware joins because one component may contain most sets, and one set may cover most rows.
    """
    roots = connected_components(edges, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    degrees = edges.groupBy("set_id").agg(F.sum("n_links").alias("to_other_sets"))
    vertices = sets.join(roots, "set_id", "left").join(degrees, "set_id", "left")
    vertices = stage(vertices.withColumn("root", F.coalesce("root", "set_id")))
    components = vertices.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.min("row_key").alias("first_key")
    )
    n_links = (F.col("copies") - 1 + F.coalesce("to_other_sets", F.lit(0))).alias(
        "n_links"
    )
    by_set = stage(
        skew_aware_left_join(vertices, components, ["root"]).select(
            "digest", "component_id", "first_key", n_links
        )
    )
    return skew_aware_left_join(sketches, by_set, ["digest"]).select(
        "row_key.doc_id",
        "n_shingles",
        F.coalesce("component_id", "row_key.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("row_key") == F.coalesce("first_key", "row_key")).alias(
            "representative"
        ),
        "row_key",
    )
