"""Queries that run the operators with production settings.

Each query takes ``(spark, data_dir)`` and processes its entire input table. ``data_dir`` contains the ``documents``,
``labels``, ``benchmark`` and ``pages`` tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import URL_RULES, Corpus
from orderlake.llm.html_extraction import extract_main_text, fit_extractor
from orderlake.llm.jaccard import jaccard_components
from orderlake.llm.line_quality import clean_lines
from orderlake.llm.pii import detect_pii, fit_span_model
from orderlake.llm.pii_spans import VALIDATED_KINDS
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.url_filter import fit_url_model, classify_urls, label_urls
from orderlake.operators.checkpoints import new_shared_path


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return each one's location, length and checksum, read back by key."""
    corpus = Corpus(spark, data_dir)
    return corpus.store_tokens(corpus.table("documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line statistics, what line cleaning removes, and whether it is kept."""
    cleaned_df = clean_lines(Corpus(spark, data_dir).table("documents"))
    return cleaned_df.withColumn(
        "clean_chars", F.length("clean_text").cast("long")
    ).drop("clean_text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with some words replaced."""
    corpus = Corpus(spark, data_dir)
    return corpus.leaks(corpus.table("documents")).drop("row_key")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    components_df = jaccard_components(
        Corpus(spark, data_dir).table("documents"), width=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    pages = Corpus(spark, data_dir).table("pages")
    return extract_main_text(pages, fit_extractor(pages))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens and flag those over 2,048 tokens, starting from an empty cache."""
    corpus = Corpus(spark, data_dir)
    return count_tokens(
        corpus.table("documents"),
        corpus.vocabulary,
        new_shared_path(spark, "token-counts"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, using either a rule or a tree model trained on the rules and spam keywords."""
    pages = Corpus(spark, data_dir).table("pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_urls(pages, URL_RULES)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label at 0.5, and whether its language threshold rejects it."""
    corpus = Corpus(spark, data_dir)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = corpus.toxicity(corpus.table("documents"))
    return scored_df.select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII span counts by kind, a digest of those spans, and all span offsets."""
    documents = Corpus(spark, data_dir).table("documents")
    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        locations = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(locations, ",")

    pii_df = detect_pii(documents, fit_span_model(documents))
    digest = F.sha2(format_spans(validated_spans), 256)
    return pii_df.select(
        "doc_id",
        *map(count_validated, VALIDATED_KINDS),
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, its sampling rate for the target mixture, and whether it is sampled."""
    corpus = Corpus(spark, data_dir)
    return corpus.mixture(corpus.table("documents")).rates.drop("row_key")
