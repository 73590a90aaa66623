"""Resample a corpus to target domain weights, using probabilistic domain assignments."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import to_list_array, map_texts
from orderlake.llm.columns import row_key
from orderlake.llm.learning import Adam, softmax
from orderlake.operators.checkpoints import settle

BIGRAM_HASH_BITS = 9

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression over hashed byte-bigram frequencies."""

    domains: Sequence[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each domain for each text."""
        if not self.domains:
            return np.zeros((len(texts), 0))
        return softmax(_extract_bigram_features(texts) @ self.weights + self.bias)


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling ``rates``, with the target and expected token counts for each domain."""

    rates: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]


def fit_domain_classifier(
    labelled: DataFrame, max_rows: int = 6_000
) -> DomainClassifier:
    """Fit on at most ``max_rows`` rows of ``labelled`` (``text``, ``domain``). Rows with a null domain are ignored."""
    train_df = labelled.dropna(subset="domain")
    train_df = train_df.select(
        F.xxhash64("text").alias("draw"), F.col("domain").cast("string"), "text"
    )
    features_df = map_texts(
        train_df,
        lambda texts: [to_list_array(_extract_bigram_features(texts))],
        "profile array<float>",
    )
    sample = features_df.orderBy("draw", "domain").limit(max_rows).toArrow()
    domains, labels = np.unique(sample["domain"].to_pylist(), return_inverse=True)
    weights = np.zeros((1 << BIGRAM_HASH_BITS, len(domains)), np.float32)
    bias = np.zeros(len(domains), np.float32)
    if len(domains):
        features = (
            sample["profile"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        feature_means = features.mean(axis=0)
        centered = features - feature_means
        one_hot = np.eye(len(domains), dtype=np.float32)[labels]
        optimizer = Adam([weights, bias])
        for _ in range(150):
            errors = (softmax(centered @ weights + bias) - one_hot) / len(one_hot)
            optimizer.step(
                [centered.T @ errors + 1e-5 * weights, errors.sum(axis=0)], 0.2
            )
        bias -= feature_means @ weights
    return DomainClassifier(domains.tolist(), weights, bias)


def mix_domains(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 1.0,
    total_tokens: float | None = None,
    tolerance: float = 0.002,
    max_steps: int = 200,
    seed: int = 0,
) -> Mixture:
    """Assign each document a sampling rate from 0 to ``max_rate`` so that expected tokens per domain match ``weights``.

    Tokens are whitespace-delimited. A domain's expected total is the sum of ``rate * n_tokens * posterior``. Its target
    is its share of ``total_tokens``, which defaults to 90% of the budget that the scarcest domain allows, capped at the
    corpus size. Domains without a weight have a target of zero. A domain that is not the top prediction for any
    document is treated as absent and its weight is ignored. If no weight remains, all rates stay at 1.

    The squared error is minimized by projected gradient descent. Each step is a single aggregation that returns one
    value per domain; rates are never collected to the driver. Optimization stops when every domain is within
    ``tolerance * total_tokens`` of its target, or with a warning if it stalls or reaches ``max_steps``.

    ``rates`` has ``doc_id``, ``row_key``, ``n_tokens``, the most likely ``domain`` (ties go to the first by name),
    ``posteriors`` in the classifier's order, ``rate``, and ``n_copies`` (the rate stochastically rounded using the
    row's hash). Null and empty texts have no tokens; long texts are not truncated. There is one output row per input
    row, including rows with null ids, and duplicate rows round the same way. Empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        token_counts = [
            len(text.split()) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [
            pa.array(token_counts, pa.int64()),
            to_list_array(classifier.posteriors(texts).astype(float)),
        ]

    domains = classifier.domains
    texts = documents.select("doc_id", row_key(), "text")
    df = settle(
        map_texts(texts, score_batch, "n_tokens long, posteriors array<double>")
    ).withColumn("rate", F.lit(1.0))
    targets = expected = available = _expected_tokens(df, len(domains))
    (present_domains,) = (
        df.filter(F.col("n_tokens") > 0)
        .agg(F.collect_set(_most_likely_domain(domains)))
        .first()
    )
    shares = np.array(
        [weights.get(domain, 0.0) * (domain in present_domains) for domain in domains]
    )
    if shares.sum() > 0:
        shares = shares / shares.sum()
        if total_tokens is None:
            total_tokens = min(
                available.sum(),
                0.9 * max_rate * (available[shares > 0] / shares[shares > 0]).min(),
            )
        targets = total_tokens * shares
        df, expected = _optimize_sampling_rates(
            df, available, targets, max_rate, tolerance * total_tokens, max_steps
        )

    uniform_noise = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) / 2.0**53
    )
    domain = _most_likely_domain(domains).alias("domain")
    n_copies = F.floor(F.col("rate") + uniform_noise).alias("n_copies")
    rates = df.select(
        "doc_id", "n_tokens", domain, "posteriors", "rate", n_copies, "row_key"
    )
    return Mixture(
        rates,
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
    )


def _extract_bigram_features(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), 1 << BIGRAM_HASH_BITS), np.float32)
    for row, text in zip(counts, texts.cast(pa.binary()).to_pylist()):
        bigrams = np.ndarray(max(len(text) - 1, 0), "<u2", text, strides=1)
        row[:] = np.bincount(
            bigrams * np.uint16(40503) >> 16 - BIGRAM_HASH_BITS, minlength=len(row)
        )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _posterior(domain_index: int) -> Column:
    return F.col("posteriors")[domain_index]


def _most_likely_domain(domains: Sequence[str]) -> Column:
    domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return F.get(F.lit(list(domains)).cast("array<string>"), domain_index)


def _expected_tokens(df: DataFrame, n_domains: int) -> np.ndarray:
    totals = [
        F.sum(F.col("rate") * F.col("n_tokens") * _posterior(domain_index))
        for domain_index in range(n_domains)
    ]
    return np.array(
        [total or 0.0 for total in df.agg(*totals).first()] if totals else []
    )


def _optimize_sampling_rates(
    df: DataFrame,
    available: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    token_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Fit the sampling rates by projected gradient descent.

    Errors are normalized by each domain's available tokens and rates are weighted by token count, so a step size of 1
    is always stable.
    """
    expected = available
    for step in range(1, max_steps + 1):
        errors = (expected - targets) / np.maximum(available, 1e-9)
        gradient = sum(
            _posterior(domain_index) * error
            for domain_index, error in enumerate(errors.tolist())
        )
        projected_rate = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        df = df.withColumn("rate", projected_rate)
        if step % _STEPS_PER_CHECKPOINT == 0:
            df = settle(df)
        previous = expected
        expected = _expected_tokens(df, len(available))
        if np.abs(expected - targets).max() <= token_tolerance:
            return df, expected
        if np.abs(expected - previous).max() <= token_tolerance / 100:
            break
    warnings.warn(
        f"The mixture misses a target by {np.abs(expected - targets).max():.0f} tokens",
        stacklevel=3,
    )
    return df, expected
