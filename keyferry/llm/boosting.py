"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal vectorized over samples and trees."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return _sigmoid(
            self.base + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting with logistic loss."""

    trees: int = 50
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, targets: np.ndarray) -> Forest:
        """Fit a model to ``targets`` in [0, 1]. With no training samples, the model always predicts 0.5."""
        n_samples, n_features = samples.shape
        prior = (targets.sum() + 1) / (n_samples + 2)
        forest = Forest(
            base=float(np.log(prior / (1 - prior))),
            features=np.zeros((self.trees, 2**self.depth - 1), np.intp),
            thresholds=np.full((self.trees, 2**self.depth - 1), np.inf),
            leaves=np.zeros((self.trees, 2**self.depth)),
        )
        if not n_samples:
            return forest
        bin_edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        margins = np.full(n_samples, forest.base)
        rng = np.random.default_rng(self.seed)
        for tree in range(self.trees):
            sampled_features = rng.permutation(n_features)[
                : max(round(self.feature_share * n_features), 1)
            ]
            probs = _sigmoid(margins)
            grad_hess = np.array([targets - probs, probs * (1 - probs)])
            node = np.zeros(n_samples, np.intp)
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    binned[sampled_features], grad_hess, node, 2**level
                )
                feature = sampled_features[feature]
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                forest.features[tree, nodes], forest.thresholds[tree, nodes] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                node = 2 * node + (
                    binned[feature[node], np.arange(n_samples)] > split_bin[node]
                )
            gradient, hessian = (
                np.bincount(node, weights, 2**self.depth) for weights in grad_hess
            )
            forest.leaves[tree] = self.learning_rate * gradient / (hessian + self.l2)
            margins += forest.leaves[tree, node]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, midway between adjacent distinct values. The last is infinite."""
        distinct = np.append(np.unique(values), np.inf)
        idx = np.searchsorted(
            distinct,
            np.quantile(
                values, np.arange(1, self.bins + 1) / self.bins, method="lower"
            ),
        )
        return (distinct[idx] + distinct[idx + 1]) / 2

    def _best_splits(
        self, binned: np.ndarray, grad_hess: np.ndarray, node: np.ndarray, n_nodes: int
    ) -> tuple:
        """Find each node's best split feature and last left-child bin from gradient and Hessian histograms."""
        hist_indices = node * self.bins + binned
        histograms = np.array(
            [
                [np.bincount(idx, w, n_nodes * self.bins) for idx in hist_indices]
                for w in grad_hess
            ]
        )
        left = (
            histograms.reshape(2, len(binned), n_nodes, self.bins)
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        total = left[..., -1:]
        left_score, right_score, parent_score = (
            gh[0] ** 2 / (gh[1] + self.l2) for gh in (left, total - left, total)
        )
        gains = (left_score + right_score - parent_score).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
