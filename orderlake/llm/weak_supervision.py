"""Train a classifier from noisy labeling functions, without ground truth (Ratner et al., NeurIPS 2016)."""

import numpy as np

from orderlake.llm.learning import Adam, logit, sigmoid

# A labeling function's prior accuracy is weighted as this many votes.
_PRIOR_VOTES = 50


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation, starting from ``priors``.

    ``votes`` has one column per labeling function: 1 for positive, -1 for negative and 0 for abstain. ``counts`` is the
    frequency of each row. Errors are assumed independent, so accuracy is inferred from agreement between functions.
    """
    accuracies = priors
    num_votes = counts @ (votes != 0)
    for _ in range(500):
        positive_probs = sigmoid(logit(base_rate) + votes @ logit(accuracies))
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        previous = accuracies
        accuracies = (expected_correct + _PRIOR_VOTES * priors) / (
            num_votes + _PRIOR_VOTES
        )
        if np.abs(accuracies - previous).max() < 1e-6:
            break
    return accuracies


def fit_sparse_logistic(
    feature_ids: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit logistic regression to soft targets and return the weights. Each row lists its active feature indices."""
    weights = np.zeros(num_features)
    optimizer = Adam([weights])
    for step in range(400):
        errors = sigmoid(weights[feature_ids].sum(axis=1)) - targets
        gradient = np.bincount(
            feature_ids.ravel(), np.repeat(errors, feature_ids.shape[1]), num_features
        )
        optimizer.step([gradient + l2_penalty * weights], 0.1 * (1 - step / 400))
    return weights
