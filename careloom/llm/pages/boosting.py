"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from careloom.llm.odds import sigmoid

N_TREES, DEPTH, N_BINS = 40, 5, 32
LEARNING_RATE, RIDGE = 0.4, 1.0


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree, stored as per-level split features and thresholds plus leaf values."""

    splits: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) in ``features``."""
        sample_indices = np.arange(features.shape[1])
        nodes = np.zeros_like(sample_indices)
        for split_features, thresholds in self.splits:
            nodes = 2 * nodes + (
                features[split_features[nodes], sample_indices] > thresholds[nodes]
            )
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose leaf values sum to log-odds. Inputs have shape (n_features, n_samples)."""

    trees: list[Tree]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit trees sequentially, each as a Newton step on the current ensemble's logistic loss."""
        quantiles = np.linspace(0, 1, N_BINS)
        bin_edges = np.quantile(features, quantiles, axis=1, method="lower").T
        bins = np.array(
            [np.searchsorted(edges, row) for edges, row in zip(bin_edges, features)]
        )
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(N_TREES):
            probs = sigmoid(log_odds)
            trees.append(
                _fit_tree(bins, bin_edges, labels - probs, probs * (1 - probs))
            )
            log_odds += trees[-1].predict(features)
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        return sum(tree.predict(features) for tree in self.trees)


def _fit_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> Tree:
    sample_indices = np.arange(len(residuals))
    nodes, splits = np.zeros_like(sample_indices), []

    def build_cumulative_histograms(values: np.ndarray, n_nodes: int) -> np.ndarray:
        """Return the cumulative sums of ``values`` over bins, indexed by (node, feature, bin)."""
        node_offsets = nodes * N_BINS
        histograms = [
            np.bincount(node_offsets + row, values, n_nodes * N_BINS) for row in bins
        ]
        return (
            np.reshape(histograms, (len(bins), n_nodes, N_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    for level in range(DEPTH):
        residual_sum = build_cumulative_histograms(residuals, 1 << level)
        hessian_sum = build_cumulative_histograms(hessians, 1 << level)
        right_residual = residual_sum[:, :, -1:] - residual_sum
        right_hessian = hessian_sum[:, :, -1:] - hessian_sum
        gains = residual_sum**2 / (hessian_sum + RIDGE) + right_residual**2 / (
            right_hessian + RIDGE
        )
        split_features, split_bins = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), N_BINS
        )
        splits.append((split_features, bin_edges[split_features, split_bins]))
        nodes = 2 * nodes + (
            bins[split_features[nodes], sample_indices] > split_bins[nodes]
        )
    residual_sum, hessian_sum = (
        np.bincount(nodes, values, 1 << DEPTH) for values in (residuals, hessians)
    )
    return Tree(splits, LEARNING_RATE * residual_sum / (hessian_sum + RIDGE))
