"""Size-bounded, deterministic samples of labelled texts for training classifiers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import sanitize_text


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents and ``max_bytes`` of total text, joined to ``labels`` on ``doc_id``.

    Ids are sampled by hash, so the result does not depend on partitioning. Only the sampled labels are broadcast, and
    no text is shuffled. Texts larger than 1/64 of ``max_bytes`` are dropped rather than truncated.
    """
    sample_key = F.xxhash64("doc_id").alias("draw")
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .distinct()
        .orderBy(sample_key, *labels.columns)
        .limit(max_rows)
    )
    text_bytes = F.octet_length("text")
    joined_df = (
        documents.withColumn("text", sanitize_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(text_bytes <= max_bytes // 64)
    )
    groups = sorted(
        joined_df.groupBy(sample_key)
        .agg(F.count("*").alias("rows"), F.sum(text_bytes).alias("bytes"))
        .collect()
    )
    running_totals = zip(
        groups,
        accumulate(group["rows"] for group in groups),
        accumulate(group["bytes"] for group in groups),
    )
    keys_in_budget = [
        group["draw"]
        for group, n_rows, n_bytes in running_totals
        if n_rows <= max_rows and n_bytes <= max_bytes
    ]
    return (
        joined_df.filter(sample_key <= keys_in_budget[-1])
        if keys_in_budget
        else joined_df.limit(0)
    )
