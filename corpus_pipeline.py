"""Pipeline from raw documents to training tokens. Each stage reads the previous stage's Parquet output."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import jaccard
from orderlake.llm.columns import drop_rows_by_key, keep_rows_by_key
from orderlake.llm.corpus import Corpus
from orderlake.operators.checkpoints import new_shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold.

    Null and empty texts are scored as having no words, and long texts are not truncated. Duplicate rows get the same
    result. All columns are returned unchanged, including nulls, and empty input produces empty output.
    """
    return drop_rows_by_key(
        docs, Corpus(spark, sf_dir).toxicity(docs).filter("rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents without words match nothing and are kept, and long texts are not truncated. Duplicate rows are reduced
    to one, and a null id sorts first. All columns are returned unchanged, and empty input produces empty output.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and long texts are searched in full. Duplicate rows get the same result. All columns
    are returned unchanged, including nulls, and empty input produces empty output.
    """
    return drop_rows_by_key(
        docs, Corpus(spark, sf_dir).leaks(docs).filter("contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents at the rates needed to reach the target domain weights.

    Null and empty texts add no tokens and are sampled normally; long texts are counted in full. Duplicate rows are kept
    or dropped together. All columns are returned unchanged, including nulls, and empty input produces empty output.
    """
    return keep_rows_by_key(
        docs, Corpus(spark, sf_dir).mixture(docs).rates.filter("n_copies > 0")
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's start offset, length and checksum as read back from it.

    A null or empty text is stored as just the end token, and long texts are not truncated. Null ids sort first, and
    duplicate rows are all stored. Other columns are ignored, and empty input produces an empty store.
    """
    return Corpus(spark, sf_dir).store_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is kept in the shared checkpoint directory."""
    output_dir = new_shared_path(spark, "corpus")
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
