"""Detect benchmark passages in training text using spaced seeds, which tolerate some word substitutions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import bind, row_key, sanitize_text
from orderlake.operators.joins import join_on

# A seed hashes the words at a mask's 1 positions. If 13 of 17 aligned words are equal, at least one mask matches.
SEED_MASKS = ("111111", "1110111", "10101111", "1010100111", "1101001001001")
# A seed and its context take about 350 bytes, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_SEEDS = 250_000

_CHUNK_WORDS = 128


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    masks: Sequence[str] = SEED_MASKS,
    window: int = 17,
    min_equal: int = 13,
) -> DataFrame:
    """Return one row per overlapping pair of document (``row_key``) and benchmark item (``item_id``).

    Words are lowercased runs of letters and digits. Both sides are hashed at every position with every mask and
    joined on the hash. A candidate is accepted if at least ``min_equal`` of ``window`` aligned words around it match.
    Items shorter than the window need the same fraction of matching words, with a minimum of eight (or all, if they
    have fewer). Items shorter than every mask never match. ``first_word`` and ``last_word`` give the span of the
    verified seeds in the document.

    Candidates are verified and partially aggregated map-side, before the shuffle. A benchmark too large to broadcast
    falls back to a shuffle join with the same result.
    """
    if not masks or any(
        len(mask) > window or mask[0] + mask[-1] != "11" for mask in masks
    ):
        raise ValueError("Every mask must fit the window, and begin and end with a 1")
    n_words = F.col("n_words")
    min_matches = F.least(
        F.lit(min_equal),
        n_words,
        F.greatest(F.ceil(n_words * min_equal / window), F.lit(8)),
    ).cast("int")
    span = F.lit([len(mask) for mask in masks])[F.col("mask")]
    context = F.slice("words", F.col("at") + 1, 2 * window - 1)
    test_seeds = (
        _build_spaced_seeds(
            _chunk_texts(benchmark, F.col("item_id"), window), masks, window
        )
        .select(
            "seed",
            "item_id",
            span.alias("span"),
            min_matches.alias("needed"),
            context.alias("expected"),
        )
        .filter(F.get("expected", window - 2 + F.col("span")).isNotNull())
    )
    chunks = _chunk_texts(documents, row_key(), window)
    train_seeds = _build_spaced_seeds(chunks, masks, window)
    if test_seeds.count() <= MAX_BROADCAST_SEEDS:
        test_seeds = F.broadcast(test_seeds)
    else:
        # Shuffle seeds without their word arrays, then join the words back for matching seeds only.
        matched_seeds = train_seeds.select("row_key", "first", "at", "seed").join(
            test_seeds, "seed", "left_semi"
        )
        train_seeds = matched_seeds.distinct().join(chunks, ["row_key", "first"])
    word_offset = F.col("first") + F.col("at")
    return (
        train_seeds.join(test_seeds, "seed")
        # The explode stops the filter from being pushed into the join, which would disable codegen for the join.
        .withColumn("found", F.explode(F.array(context)))
        .filter(_is_verified_match(window))
        .groupBy("row_key", "item_id")
        .agg(
            F.min(word_offset).alias("first_word"),
            F.max(word_offset + F.col("span") - 1).alias("last_word"),
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key``, ``contaminated`` flag, matching item count and lowest item id.

    ``match_options`` are passed to ``find_overlaps``. Null and empty texts on either side never match, and long texts
    are not truncated. Duplicate items count once, even with a null id. Each input row produces one output row, even if
    its id is null or duplicated. An empty benchmark flags nothing, and empty ``documents`` give an empty result.
    """
    overlaps = find_overlaps(documents, benchmark, **match_options).groupBy("row_key")
    overlaps = overlaps.agg(
        F.count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
    )
    return join_on(
        documents.select("doc_id", row_key()), overlaps, ["row_key"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "first_item_id",
        "row_key",
    )


def _chunk_texts(texts: DataFrame, key: Column, window: int) -> DataFrame:
    """Split each text into chunks of hashed ``words`` to limit row size. Each chunk starts at word offset ``first``
    and has ``window - 1`` words of context on both sides, null-padded at the text boundaries.
    """
    words = F.array_remove(F.split(F.lower(sanitize_text()), r"[^\p{L}\p{N}]"), "")
    padding = F.array_repeat(F.lit(None).cast("long"), window - 1)

    def split_into_chunks(padded: Column) -> Column:
        n_words = F.size(padded) - 2 * (window - 1)

        def build_chunk(start: Column) -> Column:
            chunk_words = F.slice(padded, start + 1, _CHUNK_WORDS + 2 * (window - 1))
            return F.struct(
                n_words.alias("n_words"),
                start.alias("first"),
                chunk_words.alias("words"),
            )

        return F.when(
            n_words > 0,
            F.transform(
                F.sequence(F.lit(0), n_words - 1, F.lit(_CHUNK_WORDS)), build_chunk
            ),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return texts.select(
        key, F.inline(bind(F.concat(padding, hashes, padding), split_into_chunks))
    )


def _build_spaced_seeds(
    chunks: DataFrame, masks: Sequence[str], window: int
) -> DataFrame:
    """Explode each chunk into one seed row per position (``at``) and ``mask``."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_words = [
            F.get("words", F.col("at") + offset)
            for offset, bit in enumerate(mask, window - 1)
            if bit == "1"
        ]
        return F.xxhash64(F.lit(mask_index), *seed_words)

    positions = chunks.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("words") - (2 * window - 1)))
    )
    seeds = F.array(
        *[hash_seed(mask_index, mask) for mask_index, mask in enumerate(masks)]
    )
    return positions.select("*", F.posexplode(seeds).alias("mask", "seed"))


def _is_verified_match(window: int) -> Column:
    """Check whether at least ``needed`` matching word positions fall within one window."""
    matches = F.zip_with("found", "expected", lambda found, expected: found == expected)
    match_positions = F.array_compact(
        F.transform(matches, lambda is_match, pos: F.when(is_match, pos))
    )

    def fits_in_window(positions: Column) -> Column:
        return (
            F.array_min(
                F.transform(
                    positions,
                    lambda pos, index: F.get(positions, index + F.col("needed") - 1)
                    - pos,
                )
            )
            < window
        )

    return bind(match_positions, fits_in_window)
