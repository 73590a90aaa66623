"""Gradient-boosted trees for binary classification (Friedman, 2001), scored with NumPy or as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.learning import sigmoid

_BINS = 48


@dataclass(frozen=True)
class Split:
    """A tree node. Rows with a feature value at or below the threshold go to ``low``. Numeric children are leaves."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: Sequence[Split | float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``features``."""
        margins = np.zeros(len(features))
        columns = np.ascontiguousarray(features.T)
        stack = [(tree, np.arange(len(features))) for tree in self.trees]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, Split):
                is_low = columns[node.feature][rows] <= node.threshold
                stack += [
                    child
                    for child in ((node.low, rows[is_low]), (node.high, rows[~is_low]))
                    if len(child[1])
                ]
            else:
                margins[rows] += node
        return margins

    def margin_column(self, feature_names: Sequence[str]) -> Column:
        """Return the log-odds as a SQL expression over the named feature columns."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"if(`{feature_names[node.feature]}` <= {node.threshold!r}D, {to_sql(node.low)}, {to_sql(node.high)})"

        return F.expr(" + ".join(map(to_sql, [0.0, *self.trees])))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    trees: int = 30,
    depth: int = 4,
    rate: float = 0.3,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Fit histogram-based boosted trees using the gradients and Hessians of the logistic loss."""
    if not len(labels):
        return BoostedTrees([])
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T)
        ],
        np.uint8,
    )
    margins = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, remaining_depth: int
    ) -> Split | float:
        best_split = (
            _find_best_split(bins[:, rows], grad, hess, ridge)
            if remaining_depth
            else None
        )
        if best_split is None:
            leaf = float(-rate * grad.sum() / (hess.sum() + ridge))
            margins[rows] += leaf
            return leaf
        feature, split_bin = best_split
        is_low = bins[feature, rows] <= split_bin
        children = [
            grow_tree(rows[mask], grad[mask], hess[mask], remaining_depth - 1)
            for mask in (is_low, ~is_low)
        ]
        return Split(feature, float(bin_edges[feature][split_bin]), *children)

    ensemble = []
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            grow_tree(
                np.arange(len(labels)),
                weights * (probs - labels),
                weights * probs * (1 - probs),
                depth,
            )
        )
    return BoostedTrees(ensemble)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, subsampled at quantiles if there are too many."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= _BINS:
        return midpoints
    quantiles = np.quantile(column, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
    return midpoints[
        np.unique(np.searchsorted(values, quantiles).clip(max=len(midpoints) - 1))
    ]


def _find_best_split(
    bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, ridge: float
) -> tuple[int, int] | None:
    cum_grad, cum_hess = (
        np.cumsum([np.bincount(row, weights, _BINS) for row in bins], axis=1)
        for weights in (grad, hess)
    )
    total_grad = cum_grad[:, -1:]
    total_hess = cum_hess[:, -1:]
    gains = cum_grad**2 / (cum_hess + ridge) + (total_grad - cum_grad) ** 2 / (
        total_hess - cum_hess + ridge
    )
    gains -= total_grad**2 / (total_hess + ridge)
    return divmod(int(gains.argmax()), _BINS) if gains.max() > 1e-3 else None
