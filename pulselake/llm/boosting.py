"""Gradient-boosted decision trees for binary classification, with second-order histogram splits."""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    Each array has one row per tree, and node ``n`` has children ``2n`` and ``2n + 1``. A sample
    goes to the right child if its feature value exceeds the split threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 120,
        depth: int = 5,
        learning_rate: float = 0.25,
        l2_penalty: float = 1.0,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising logistic loss with an L2 penalty on the leaf values."""
        edges = np.stack([_compute_bin_edges(column) for column in features.T])
        bins = np.stack(list(map(np.searchsorted, edges, features.T)), axis=1)
        shape = (n_trees, 2**depth)
        model = cls(
            np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
        )
        logits = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for tree in range(n_trees):
            probs = (1 + np.tanh(logits / 2)) / 2
            gradient, hessian = labels - probs, probs * (1 - probs)
            node = np.zeros(len(labels), np.int64)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, node, n_nodes, gradient, hessian, l2_penalty
                )
                model.features[tree, n_nodes : 2 * n_nodes] = feature
                model.cuts[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
                node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
            grad_sum, hess_sum = (
                np.bincount(node, values, 2**depth) for values in (gradient, hessian)
            )
            model.leaves[tree] = learning_rate * grad_sum / (hess_sum + l2_penalty)
            logits += model.leaves[tree, node]
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row, traversing all trees at once."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        node = np.ones((len(features), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                features[rows, self.features[trees, node]] > self.cuts[trees, node]
            )
        return self.leaves[trees, node - n_leaves].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: distinct values if cardinality is low, else quantiles."""
    values = np.unique(column)
    if len(values) >= _BINS:
        values = np.unique(
            np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
        )
    return np.pad(values, (0, _BINS - len(values)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features = bins.shape[1]
    flat_bins = (
        node[:, None] * (n_features * _BINS) + np.arange(n_features) * _BINS + bins
    ).ravel()
    left_grad, left_hess = (
        np.bincount(
            flat_bins, np.repeat(values, n_features), n_nodes * n_features * _BINS
        )
        .reshape(n_nodes, n_features, _BINS)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gain = left_grad**2 / (left_hess + l2_penalty) + right_grad**2 / (
        right_hess + l2_penalty
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)
