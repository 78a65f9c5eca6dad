"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete: node ``i`` has children ``2i + 1`` and ``2i + 2``, and a node with no useful
split routes all rows left. This lets inference traverse all trees for a whole batch at once, with
one array lookup per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from graincast.llm.training import logistic


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``ridge`` and ``min_leaf_curvature`` apply to summed Hessians."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_curvature: float = 0.1


@dataclass(frozen=True)
class FlatForest:
    """Tree ensemble with tree ``t`` in row ``t`` of each array. Values over a threshold go right."""

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of a feature matrix."""
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            goes_right = (
                samples[row, self.features[tree, nodes]] > self.thresholds[tree, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return logistic(
            self.base_margin + self.leaves[tree, nodes - num_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> FlatForest:
    """Fit boosted trees with weighted logistic loss. With no samples, the model predicts 0.5."""
    num_splits = 2**config.depth - 1
    weights = weights / weights.mean() if len(samples) else weights
    forest = FlatForest(
        float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))),
        np.zeros((config.trees, num_splits), np.intp),
        np.full((config.trees, num_splits), np.inf),
        np.zeros((config.trees, num_splits + 1)),
    )
    if not len(samples):
        return forest

    edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margins = np.full(len(samples), forest.base_margin)
    for tree in range(config.trees):
        probs = logistic(margins)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(config.depth):
            width = 2**level
            hists = (
                _histograms(binned, nodes, width, config, v)
                for v in (gradients, hessians)
            )
            feature, last_left_bin = _best_splits(*hists, config)
            forest.features[tree, width - 1 : 2 * width - 1] = feature
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                feature, last_left_bin
            ]
            sample_bins = binned[feature[nodes], np.arange(len(samples))]
            nodes = 2 * nodes + (sample_bins > last_left_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, v, num_splits + 1) for v in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -config.learning_rate * grad_sum / (hess_sum + config.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each quantile bin's upper edge, midway to the next value. The last is infinite."""
    distinct = np.r_[np.unique(values), np.inf]
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _histograms(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    config: BoostingConfig,
    values: np.ndarray,
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin."""
    node_offsets = nodes * config.bins
    hists = [
        np.bincount(node_offsets + bins, values, num_nodes * config.bins)
        for bins in binned
    ]
    return np.stack([hist.reshape(num_nodes, -1) for hist in hists], axis=1)


def _best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and last left bin, or the final bin if no gain."""
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    right_grad = total_grad - left_grad
    right_hess = total_hess - left_hess
    gains = (
        left_grad**2 / (left_hess + config.ridge)
        + right_grad**2 / (right_hess + config.ridge)
        - total_grad**2 / (total_hess + config.ridge)
    )
    gains[np.minimum(left_hess, right_hess) < config.min_leaf_curvature] = 0
    gains = gains.reshape(len(gains), -1)
    best = np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), config.bins - 1)
    return np.divmod(best, config.bins)
