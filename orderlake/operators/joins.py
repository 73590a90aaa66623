"""Null-safe and skew-aware joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it appears in more than 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 1_000
# Maximum number of 64-bit words in the Bloom filter that ``bloom_anti_join`` broadcasts, regardless of key count.
SIEVE_WORDS = 1 << 19


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns.

    No join hint is set, so Spark broadcasts a side only if it is under the session's size threshold. Otherwise each
    side gets its own exchange directly below the join, even if it was just aggregated on ``keys``. This plan shape
    lets adaptive query execution (AQE) split a hot key across tasks.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to ``lookup`` (one narrow row per key) without shuffling hot-key rows.

    One pass detects the hot keys, whether or not they have a match. At most ``MAX_HOT_KEYS`` lookup rows are broadcast
    for them, and all other rows use a regular ``join_on``. This does not depend on AQE. Both inputs are read more than
    once, so they should be materialized.
    """
    key_hash = F.xxhash64(*keys)
    (hot_hashes,) = (
        rows.select(key_hash.alias("hashed"))
        .freqItems(["hashed"], 1 / MAX_HOT_KEYS)
        .first()
    )
    if not hot_hashes:
        return join_on(rows, lookup, keys, "left")
    is_hot = key_hash.isin(hot_hashes)
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    hot_joined = join_on(
        rows.filter(is_hot), F.broadcast(lookup.filter(is_hot)), keys, "left"
    )
    return hot_joined.unionByName(
        join_on(rows.filter(~is_hot), lookup.filter(~is_hot), keys, "left")
    )


def bloom_anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left anti join, using a Bloom filter to avoid shuffling most retained rows.

    Each excluded key sets two bits in a broadcast Bloom filter. A row with either bit unset cannot match, so only
    possible matches go through the exact join. Both inputs are read twice, so they should be materialized.
    """
    excluded = excluded.select(
        *[F.col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    key_hash = F.xxhash64(*keys)

    def bit_mask(offset: int) -> Column:
        bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(SIEVE_WORDS))
    mask = bit_mask(0).bitwiseOR(bit_mask(6))
    bloom = excluded.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unmatched, candidates = (
        probed.filter(condition).drop(*bloom.columns)
        for condition in (~might_match, might_match)
    )
    return unmatched.unionByName(join_on(candidates, excluded, keys, "left_anti"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
