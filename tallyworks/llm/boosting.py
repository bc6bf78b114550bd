"""Gradient-boosted trees for binary classification (Friedman, 2001), stored as arrays for batch scoring of nodes.

Feature matrices have shape ``(n_features, n_samples)``.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.logistic import sigmoid

_BINS = 32
_L2_PENALTY = 1.0
# Well-classified examples are sampled at this rate for each tree and upweighted to compensate.
_EASY_EXAMPLE_FRACTION = 0.04


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each sample."""
        sample_idx = np.arange(matrix.shape[1])
        total = np.zeros(matrix.shape[1])
        for feature, threshold, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(sample_idx), np.intp)
            row_start = feature * len(sample_idx)
            for _ in range(len(feature).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (matrix.take(row_start[node] + sample_idx) > threshold[node])
                )
            total += leaves[node - len(feature)]
        return total


def _grow_tree(
    binned: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise from gradient and Hessian histograms. Return its split features, bins and leaf values."""
    sample_idx = np.arange(len(grad))
    node = np.zeros(len(grad), np.intp)
    splits = []
    for level in range(depth):
        shape = (1 << level, len(binned), _BINS)
        hist_idx = (
            (node * len(binned) + np.arange(len(binned))[:, None]) * _BINS + binned
        ).ravel()
        left_grad, left_hess = (
            np.bincount(hist_idx, np.tile(values, len(binned)), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (grad, hess)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
            right_hess + _L2_PENALTY
        )
        feature, split_bin = np.divmod(gain.reshape(shape[0], -1).argmax(axis=1), _BINS)
        splits.append((feature, split_bin))
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
    leaves = -np.bincount(node, grad, 1 << depth) / (
        np.bincount(node, hess, 1 << depth) + _L2_PENALTY
    )
    return *np.concatenate(splits, axis=1), leaves


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss. The training data must fit in memory."""
    bin_edges = np.quantile(matrix, np.linspace(0, 1, _BINS), axis=1, method="lower").T
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, matrix)],
        np.uint8,
    )
    logits = np.zeros(len(labels))
    ensemble = []
    rng = np.random.default_rng(0)
    for _ in range(trees):
        probs = sigmoid(logits)
        sample_rate = np.maximum(np.abs(probs - labels), _EASY_EXAMPLE_FRACTION)
        is_sampled = rng.random(len(labels)) < sample_rate
        grad = ((probs - labels) / sample_rate)[is_sampled]
        hess = (probs * (1 - probs) / sample_rate)[is_sampled]
        feature, split_bin, leaves = _grow_tree(
            binned[:, is_sampled], grad, hess, depth
        )
        ensemble.append(
            (
                feature[None],
                bin_edges[feature, split_bin][None],
                learning_rate * leaves[None],
            )
        )
        logits += BoostedTrees(*ensemble[-1]).logits(matrix)
    return BoostedTrees(*map(np.concatenate, zip(*ensemble)))
