"""Token counting with a cache keyed by content digest, so that no text is encoded twice by the same tokenizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import map_texts
from orderlake.llm.columns import sanitize_text
from orderlake.llm.tokenizing import Vocabulary, encoder_for
from orderlake.operators.checkpoints import settle
from orderlake.operators.joins import join_on, skew_aware_left_join
from orderlake.sources.files import last_glob_match

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"
# Each digest takes about 150 bytes in a hash table, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_MISSES = 500_000

_KEY = ["content_digest"]


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, cache: str, limit: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``cache`` is the path of a Parquet table partitioned by tokenizer version, which need not exist yet. Distinct
    uncached texts are encoded and their counts appended, then all counts are read from the cache. Duplicate entries
    from separate runs are harmless. Lookups use only digests, so a fully cached corpus is scanned once and no text is
    shuffled.

    Null or empty text has zero bytes and tokens, and long text is not truncated. Every input row produces an output
    row, even if its id is null or duplicated. Empty input gives an empty result.
    """
    spark = documents.sparkSession
    digest = _content_digest(vocabulary).alias("content_digest")

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        _, offsets = encoder_for(vocabulary).encode(texts)
        return [pa.array(np.diff(offsets))]

    digests_df = settle(
        documents.select(
            "doc_id",
            F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
            digest,
        )
    )
    misses_df = find_cache_misses(
        documents.select(digest, "text"),
        digests_df,
        read_cached_counts(spark, cache, vocabulary),
    )
    new_counts_df = map_texts(
        misses_df, count_batch_tokens, "n_tokens long"
    ).withColumn("tokenizer_digest", F.lit(vocabulary.version))
    new_counts_df.write.mode("append").partitionBy("tokenizer_digest").parquet(cache)

    counts_df = skew_aware_left_join(
        digests_df,
        read_cached_counts(spark, cache, vocabulary).dropDuplicates(_KEY),
        _KEY,
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def find_cache_misses(
    texts_df: DataFrame, digests_df: DataFrame, cached_df: DataFrame
) -> DataFrame:
    """Return one row of ``texts_df`` for each ``content_digest`` missing from ``cached_df``.

    ``digests_df`` holds the same digests without the text. If there are few misses, their digests are broadcast to
    filter the texts during the scan. Otherwise the texts are shuffled once, after map-side deduplication. Both
    strategies return the same rows.
    """
    missing_df = digests_df.select(*_KEY).distinct().join(cached_df, _KEY, "left_anti")
    n_missing = missing_df.count()
    if not n_missing:
        return texts_df.limit(0)
    if n_missing <= min(MAX_BROADCAST_MISSES, digests_df.count() // 2):
        return join_on(texts_df, F.broadcast(missing_df), _KEY).dropDuplicates(_KEY)
    return texts_df.dropDuplicates(_KEY).join(cached_df, _KEY, "left_anti")


def read_cached_counts(
    spark: SparkSession, cache: str, vocabulary: Vocabulary
) -> DataFrame:
    """Read the cached ``content_digest`` and ``n_tokens`` for one tokenizer version."""
    if last_glob_match(spark, cache) is None:
        return spark.createDataFrame([], CACHE_SCHEMA).limit(0).drop("tokenizer_digest")
    cached_df = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    return cached_df.filter(F.col("tokenizer_digest") == vocabulary.version).drop(
        "tokenizer_digest"
    )


def _content_digest(vocabulary: Vocabulary) -> Column:
    """Return the SHA-256 of the text, normalizing whitespace only if that cannot change this tokenizer's count."""
    content = sanitize_text()
    if encoder_for(vocabulary).ignores_spacing:
        content = F.trim(F.regexp_replace(content, r"\s{2,}|[\t-\r]", " "))
    return F.unhex(F.sha2(content, 256))
