"""Histogram gradient-boosted trees for binary classification, stored as flat arrays.

All trees are complete and have the same depth, so node `i` has children `2i + 1` and `2i + 2`, and
one vectorised step moves every row down one level of every tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A fitted ensemble: split features, split thresholds and leaf log odds, one row per tree."""

    base_log_odds: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_log_odds + self.leaves[trees, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest to labels in [0, 1] using logistic loss. With no rows, it predicts 0.5."""
    edges = _compute_bin_edges(rows, params.n_bins)
    bins = np.stack(
        [np.searchsorted(bin_edges, values) for bin_edges, values in zip(edges, rows.T)]
    )
    base_log_odds = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), base_log_odds)
    trees = []
    for _ in range(params.n_trees):
        predicted = _sigmoid(log_odds)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        features, split_bins, leaf_indices = _grow_tree(
            bins, gradients, hessians, params
        )
        gradient_sums = np.bincount(leaf_indices, gradients, 2**params.depth)
        hessian_sums = np.bincount(leaf_indices, hessians, 2**params.depth)
        leaves = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2_penalty)
        )
        log_odds += leaves[leaf_indices]
        trees.append((features, edges[features, split_bins], leaves))
    return Forest(base_log_odds, *map(np.stack, zip(*trees, strict=True)))


def _compute_bin_edges(rows: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the inclusive upper edges of each feature's quantile bins; the last is infinite.

    Each edge is the midpoint between adjacent observed values, so splits have a margin on both sides.
    """
    edges = np.full((rows.shape[1], n_bins), np.inf)
    for feature, values in enumerate(np.sort(rows.T) if len(rows) else []):
        quantiles = np.unique(values[np.arange(1, n_bins) * len(values) // n_bins])
        quantiles = quantiles[quantiles < values[-1]]
        next_values = values[np.searchsorted(values, quantiles, side="right")]
        edges[feature, : len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each split's feature and highest left bin, in level order, and each row's leaf."""
    row_indices = np.arange(len(gradients))
    nodes = np.zeros(len(gradients), np.intp)
    levels = []
    for level in range(params.depth):
        shape = (2**level, params.n_bins)
        flat_bins = bins + nodes * params.n_bins
        features, split_bins = _find_best_splits(
            _build_histograms(flat_bins, gradients, shape),
            _build_histograms(flat_bins, hessians, shape),
            params,
        )
        nodes = 2 * nodes + (bins[features[nodes], row_indices] > split_bins[nodes])
        levels.append((features, split_bins))
    return *map(np.concatenate, zip(*levels, strict=True)), nodes


def _build_histograms(
    flat_bins: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `values` by node, feature and bin."""
    sums = [
        np.bincount(indices, values, shape[0] * shape[1]).reshape(shape)
        for indices in flat_bins
    ]
    return np.stack(sums, axis=1)


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's highest-gain split. If no split reduces the loss, all its rows go left."""

    def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2_penalty)

    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    right_grad = total_grad - left_grad
    right_hess = total_hess - left_hess
    gains = (
        score(left_grad, left_hess)
        + score(right_grad, right_hess)
        - score(total_grad, total_hess)
    )
    gains[np.minimum(left_hess, right_hess) < params.min_leaf_weight] = 0
    gains = gains.reshape(len(gains), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, params.n_bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
