"""Score documents for toxicity with a convolutional classifier and reject them using per-language thresholds."""

import pickle
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_texts
from orderlake.llm.columns import row_key
from orderlake.llm.sampling import labelled_sample
from orderlake.llm.shipping import ship_package
from orderlake.llm.text_cnn import TextCNNConfig, TextCNN, fit_network
from orderlake.operators.checkpoints import settle
from orderlake.operators.joins import join_on

DEFAULT_THRESHOLD = 0.5
# Shifting a threshold by 0.1 must save more than one error, so that languages with few labels stay near the default.
_ERRORS_PER_UNIT = 10


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
    shape: TextCNNConfig = TextCNNConfig(),
) -> TextCNN:
    """Train on a sample of the texts labelled by ``labels.toxic``, capped at ``max_rows`` and ``max_bytes``.

    Labels other than 0 and 1 are ignored, and examples are deduplicated. The text is the only feature. Training runs
    on a single executor, and only the weights are collected to the driver.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"network": [zlib.compress(pickle.dumps(fit_network(batches, shape)), 1)]}
        )

    ship_package(documents.sparkSession)
    sample = labelled_sample(
        documents.select("doc_id", "text"),
        _filter_valid_labels(labels),
        max_rows,
        max_bytes,
    )
    examples = sample.select("text", F.col("toxic").alias("label")).distinct()
    model_rows = examples.repartition(1).mapInArrow(train, "network binary").collect()
    return (
        pickle.loads(zlib.decompress(model_rows[0]["network"]))
        if model_rows
        else fit_network([], shape)
    )


def score_toxicity(documents: DataFrame, model: TextCNN) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``lang``, and the toxicity ``score`` (0 to 1) of its full text."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select("doc_id", row_key(), F.col("lang").cast("string"), "text")
    return map_texts(
        texts,
        lambda batch: [pa.array(broadcast_model.value.score(batch))],
        "score double",
    )


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the ``threshold`` per ``lang``, in steps of 0.05, that minimizes penalized errors on all labelled rows."""
    labelled = scores.join(_filter_valid_labels(labels), "doc_id")
    histogram = labelled.groupBy(
        "lang", "toxic", F.floor(F.col("score") * 20).alias("bin")
    ).count()
    candidates = histogram.withColumn("cut", F.explode(F.sequence(F.lit(2), F.lit(18))))
    is_misclassified = (F.col("bin") >= F.col("cut")) != (F.col("toxic") == 1)
    errors = candidates.groupBy("lang", (F.col("cut") / 20).alias("threshold"))
    errors = errors.agg(
        F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias("errors")
    )
    deviation = F.abs(F.col("threshold") - DEFAULT_THRESHOLD)
    cost = F.struct(
        F.round(F.col("errors") + _ERRORS_PER_UNIT * deviation, 6),
        deviation,
        "threshold",
    )
    return errors.groupBy("lang").agg(F.min_by("threshold", cost).alias("threshold"))


def classify_toxicity(
    documents: DataFrame, model: TextCNN, labels: DataFrame
) -> DataFrame:
    """Score every row, and add its language's ``threshold`` and a ``rejected`` flag.

    A null or empty text is scored as having no words, and long texts are not truncated. A null language forms its own
    group, and languages without labels use the default threshold. A score equal to the threshold is rejected. Returns
    one row per input row, including rows with null or duplicate ids. Empty input produces an empty result.
    """
    scores = settle(score_toxicity(documents, model))
    with_thresholds = join_on(
        scores, calibrate_thresholds(scores, labels), ["lang"], "left"
    )
    return with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
