"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from candlehouse.llm.texts import sigmoid

BINS = 64


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, stored one per array row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Values above a node's threshold go to the right child. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is vectorized over rows and trees, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.thresholds[tree, node])
        return sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    l2_penalty: float = 1.0,
) -> Forest:
    """Fit trees sequentially to the gradient of the logistic loss. With no training rows, the model predicts 0.5."""
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    num_internal_nodes = 2**depth - 1
    features = np.zeros((trees, num_internal_nodes), np.int64)
    thresholds = np.full((trees, num_internal_nodes), np.inf)
    leaves = np.zeros((trees, num_internal_nodes + 1))
    if not len(labels):
        return Forest(features, thresholds, leaves, bias)
    bin_edges = np.quantile(samples, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            feature, split_bin, has_gain = _find_best_splits(
                bins, node, 2**level, residuals, hessians, l2_penalty
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_nodes], thresholds[tree, level_nodes] = (
                feature,
                np.where(has_gain, bin_edges[feature, split_bin], np.inf),
            )
            node = 2 * node + (
                has_gain[node] & (bins[feature[node], rows] > split_bin[node])
            )
        leaves[tree] = (
            learning_rate
            * np.bincount(node, residuals, num_internal_nodes + 1)
            / (np.bincount(node, hessians, num_internal_nodes + 1) + l2_penalty)
        )
        margins += leaves[tree, node]
    return Forest(features, thresholds, leaves, bias)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: its feature, its last left bin, and whether it reduces the loss."""
    histogram_indices = bins + node * BINS

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * BINS).reshape(num_nodes, BINS)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + l2_penalty)

    residual_sum = build_cumulative_histograms(residuals)
    hessian_sum = build_cumulative_histograms(hessians)
    left = (residual_sum[..., :-1], hessian_sum[..., :-1])
    parent = (residual_sum[..., -1:], hessian_sum[..., -1:])
    gains = (
        score_node(*left)
        + score_node(parent[0] - left[0], parent[1] - left[1])
        - score_node(*parent)
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), BINS - 1)
    return feature, split_bin, gains.max(axis=1) > 1e-6
