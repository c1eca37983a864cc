"""Lightweight tree ensembles that score candidates within the task that generated them.

Scoring with MLlib would require one row per candidate and a shuffle to join the predictions back to their texts. These
models are just a few arrays, fitted on a bounded sample of labelled candidates and then broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class Tree:
    """A complete binary decision tree.

    Node ``n`` routes a row to ``2n + 1`` if its split feature exceeds the threshold ``cuts[n]``, otherwise to ``2n``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(rows), int)
        row_indices = np.arange(len(rows))
        for _ in range(int(math.log2(len(self.leaves)))):
            nodes = 2 * nodes + (
                rows[row_indices, self.features[nodes]] > self.cuts[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


class _TreeBuilder:
    """Builds trees level by level from feature histograms, reusing the same binned training rows."""

    def __init__(self, rows: np.ndarray):
        quantiles = np.linspace(0, 1, _NUM_BINS)
        self.edges = np.array(
            [
                np.quantile(np.unique(column), quantiles, method="nearest")
                for column in rows.T
            ]
        )
        self.bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, rows.T)
            ]
        )

    def grow(
        self,
        targets: np.ndarray,
        weights: np.ndarray,
        feature_mask: np.ndarray,
        smoothing: float,
    ) -> Tree:
        """Fit a tree whose leaf values are ``sum(targets) / (sum(weights) + smoothing)``.

        ``feature_mask[node, feature]`` marks the features each node may split on. Its length sets the number of leaves.
        """
        num_leaves, num_features = feature_mask.shape
        features = np.zeros(num_leaves, int)
        thresholds = np.full(num_leaves, np.inf)
        nodes = np.zeros(len(targets), int)
        for num_nodes in 2 ** np.arange(int(math.log2(num_leaves))):
            bin_indices = (
                (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
                + self.bins
            ).ravel()
            histograms = [
                np.bincount(
                    bin_indices,
                    values.repeat(num_features),
                    num_nodes * num_features * _NUM_BINS,
                )
                for values in (targets, weights)
            ]
            left_sums = np.reshape(
                histograms, (2, num_nodes, num_features, _NUM_BINS)
            ).cumsum(axis=-1)
            scores = sum(
                target**2 / (weight + smoothing)
                for target, weight in (left_sums, left_sums[..., -1:] - left_sums)
            )
            gains = (
                (scores - scores[..., -1:])
                * feature_mask[num_nodes : 2 * num_nodes, :, None]
            ).reshape(num_nodes, -1)
            (best_feature, best_bin), should_split = (
                np.divmod(gains.argmax(axis=1), _NUM_BINS),
                gains.max(axis=1) > 1e-6,
            )
            features[num_nodes : 2 * num_nodes] = best_feature
            thresholds[num_nodes : 2 * num_nodes] = np.where(
                should_split, self.edges[best_feature, best_bin], np.inf
            )
            nodes = 2 * nodes + (
                should_split[nodes]
                & (
                    self.bins[np.arange(len(nodes)), best_feature[nodes]]
                    > best_bin[nodes]
                )
            )
        leaf_values = np.bincount(nodes, targets, num_leaves) / (
            np.bincount(nodes, weights, num_leaves) + smoothing
        )
        return Tree(features, thresholds, leaf_values)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss and a Newton step in each leaf (Friedman, 2001)."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        *,
        num_rounds: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        builder = _TreeBuilder(rows)
        log_odds = np.zeros(len(rows))
        trees = []
        feature_mask = np.ones((2**depth, rows.shape[1]), bool)
        for _ in range(num_rounds):
            probs = sigmoid(log_odds)
            trees.append(
                builder.grow(
                    learning_rate * (labels - probs),
                    probs * (1 - probs),
                    feature_mask,
                    smoothing=1.0,
                )
            )
            log_odds += trees[-1].predict(rows)
        return cls(trees)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.predict(rows) for tree in self.trees)


@dataclass(frozen=True)
class RandomForest:
    """Trees fitted on bootstrap samples, with a random subset of the features at each node (Breiman, 2001)."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        *,
        num_trees: int = 40,
        depth: int = 8,
        feature_fraction: float = 0.25,
        seed: int = 0,
    ) -> RandomForest:
        builder = _TreeBuilder(rows)
        rng = np.random.default_rng(seed)
        trees = []
        for _ in range(num_trees):
            sample_counts = np.bincount(
                rng.integers(len(rows), size=len(rows)), minlength=len(rows)
            )
            feature_mask = rng.random((2**depth, rows.shape[1])) < feature_fraction
            trees.append(
                builder.grow(
                    sample_counts * labels, sample_counts, feature_mask, smoothing=1e-9
                )
            )
        return cls(trees)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.predict(rows) for tree in self.trees) / len(self.trees)
