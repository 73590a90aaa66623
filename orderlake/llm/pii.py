"""PII detection by weak supervision: estimate labeler accuracies from their votes, then train a span classifier."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import array_sum, sanitize_text
from orderlake.llm.learning import logit, sigmoid
from orderlake.llm.pii_labelers import LABELERS, apply_labelers
from orderlake.llm.pii_spans import find_candidate_spans
from orderlake.llm.weak_supervision import estimate_reliabilities, fit_sparse_logistic

# Prior probability that a span is PII when all labelers abstain.
BASE_RATE = 0.25

_VOTE_FEATURES = 3 * len(LABELERS)
_HASHED_FEATURES = 1 << 13


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the weights of the logistic classifier trained from them."""

    reliabilities: Mapping[str, float]
    weights: np.ndarray


def fit_span_model(documents: DataFrame, examples_per_pattern: int = 128) -> SpanModel:
    """Estimate labeler reliabilities from the votes on all candidate spans, and train the classifier on soft labels.

    A single aggregation counts each (kind, votes) pattern and samples up to ``examples_per_pattern`` spans from it. At
    most seven labelers vote on any one kind, so the data collected to the driver is bounded regardless of corpus size.
    """
    spans_df = documents.select(
        F.explode(find_candidate_spans(sanitize_text())).alias("span")
    )
    span = F.col("span")
    votes_df = spans_df.select(
        span["kind"].alias("kind"),
        apply_labelers(span).alias("votes"),
        _lexical_features(span).alias("wording"),
    )
    buckets = votes_df.groupBy(
        "kind", "votes", F.pmod(F.xxhash64("wording"), F.lit(examples_per_pattern))
    )
    rows = sorted(
        buckets.agg(
            F.count("*").alias("spans"), F.min("wording").alias("wording")
        ).collect()
    )

    votes = np.array([row["votes"] for row in rows], int).reshape(
        len(rows), len(LABELERS)
    )
    # Spans with a single vote get zero weight: without agreement or conflict, they carry no signal about accuracy.
    counts = np.array([row["spans"] for row in rows]) * (
        np.count_nonzero(votes, axis=1) > 1
    )
    accuracies = estimate_reliabilities(
        votes, counts, np.array([labeler.accuracy for labeler in LABELERS]), BASE_RATE
    )
    soft_labels = sigmoid(logit(BASE_RATE) + votes @ logit(accuracies))
    lexical_features = np.array([row["wording"] for row in rows], int).reshape(
        len(rows), -1 if rows else 0
    )
    features = np.hstack([3 * np.arange(len(LABELERS)) + votes + 1, lexical_features])
    weights = fit_sparse_logistic(
        features, soft_labels, _VOTE_FEATURES + _HASHED_FEATURES
    )
    return SpanModel(
        {
            labeler.name: accuracy
            for labeler, accuracy in zip(LABELERS, accuracies.tolist())
        },
        weights,
    )


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and detected PII ``spans``.

    Each span includes ``start``, ``end``, ``kind``, ``value``, ``proven`` and ``probability``. Emails are always marked
    ``proven`` and returned, as are IP addresses, card numbers and international phone numbers that pass validation.
    Other spans are returned if their probability exceeds 0.5. Offsets are in code points, ``end`` is exclusive, and
    spans of different kinds may overlap. Spans are sorted by start, with ties broken by the order of ``PII_KINDS``.
    Requires no shuffle and runs no Python on executors.

    Null or empty text has no spans, and long text is not truncated. Rows are processed independently, so null and
    duplicate ids are preserved, and empty input gives an empty result.
    """
    weights = F.split(
        F.lit(" ".join(f"{weight:.4g}" for weight in model.weights)), " "
    ).cast("array<double>")

    def score_span(span: Column) -> Column:
        features = F.concat(
            F.transform(apply_labelers(span), lambda vote, i: 3 * i + vote + 1),
            _lexical_features(span),
        )
        margin = array_sum(
            F.transform(features, lambda feature: weights[feature]), "double"
        )
        fields = [
            span[name].alias(name)
            for name in ("start", "rank", "end", "kind", "value", "proven")
        ]
        return F.struct(*fields, (1 / (1 + F.exp(-margin))).alias("probability"))

    candidates = F.transform(find_candidate_spans(sanitize_text()), score_span)
    spans = F.filter(
        candidates, lambda span: span["proven"] | (span["probability"] > 0.5)
    )
    # The explode blocks predicate pushdown, which would make a downstream filter search every text again.
    return documents.select(
        "doc_id", F.explode(F.array(F.sort_array(spans))).alias("spans")
    )


def _lexical_features(span: Column) -> Column:
    """Return hashed feature indices for a span's kind and, per kind, its shape, first/last words and adjacent words."""
    shape = span["value"]
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    features = [
        F.lit(""),
        shape,
        F.substring_index(span["value"], " ", 1),
        F.substring_index(span["value"], " ", -1),
        F.regexp_extract(span["before"], r"(\p{L}++)\P{L}*+$", 1),
        F.regexp_extract(span["after"], r"\p{L}+", 0),
    ]
    hashes = [
        F.hash(span["kind"], F.lit(i), feature) for i, feature in enumerate(features)
    ]
    return F.array(
        *[
            _VOTE_FEATURES + F.pmod(feature_hash, F.lit(_HASHED_FEATURES))
            for feature_hash in hashes
        ]
    )
