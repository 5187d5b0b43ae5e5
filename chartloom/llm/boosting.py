"""Gradient-boosted decision trees for binary classification, small enough to train in a second."""

from typing import NamedTuple

import numpy as np

from chartloom.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        total = np.zeros(len(rows))
        n_internal_nodes = self.features.shape[1]
        row_idx = np.arange(len(rows))
        for features, thresholds, leaves in zip(*self):
            node = np.zeros(len(rows), np.int64)
            for _ in range(n_internal_nodes.bit_length()):
                node = 2 * node + 1 + (rows[row_idx, features[node]] > thresholds[node])
            total += leaves[node - n_internal_nodes]
        return total


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    n_features = binned.shape[1]
    hist_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + binned
    ).ravel()
    left_resid, left_hess = (
        np.bincount(
            hist_idx, np.repeat(values, n_features), n_nodes * n_features * _NUM_BINS
        )
        .reshape(n_nodes, n_features, _NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_resid**2 / (left_hess + _L2_PENALTY) + right_resid**2 / (
        right_hess + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using quantile-binned histograms."""
    edges = np.quantile(
        rows, np.arange(_NUM_BINS) / _NUM_BINS, axis=0, method="lower"
    ).T
    binned = np.column_stack(
        [np.searchsorted(e[:-1], column) for e, column in zip(edges, rows.T)]
    )
    edges[:, -1] = np.inf
    margins, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node, features, thresholds = np.zeros(len(rows), np.int64), [], []
        for level in range(depth):
            feature, last_bin = _best_splits(
                binned, node, 2**level, residuals, hessians
            )
            features.extend(feature)
            thresholds.extend(edges[feature, last_bin])
            node = 2 * node + (
                binned[np.arange(len(rows)), feature[node]] > last_bin[node]
            )
        leaf_resid, leaf_hess = (
            np.bincount(node, x, 2**depth) for x in (residuals, hessians)
        )
        leaves = learning_rate * leaf_resid / (leaf_hess + _L2_PENALTY)
        margins += leaves[node]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))
