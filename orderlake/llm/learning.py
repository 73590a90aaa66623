"""Numerical utilities shared by the lightweight models in this package."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log-odds, clipping the input to keep the result finite."""
    clipped = np.clip(probabilities, 1e-9, 1 - 1e-9)
    return np.log(clipped / (1 - clipped))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to a probability distribution."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


class Adam:
    """The Adam optimizer (Kingma and Ba, ICLR 2015). Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros(param.shape), np.zeros(param.shape)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Apply one update with learning rate ``lr``, given one gradient per weight array."""
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-6)
            )
