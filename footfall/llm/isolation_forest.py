"""Isolation forest (Liu et al., 2008): samples isolated by few random splits are anomalous.

The trees are fitted on normal samples. A new sample outside a node's bounding box would have
expanded that box, and the node's split would have isolated it with a probability equal to the
fraction of the expanded box's extent that it adds (Guha et al., 2016). Path lengths are expected
values under that rule, so a feature that is constant in the training data still affects the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationTree:
    """An array-backed complete binary tree: node i has children 2i + 1 and 2i + 2.

    For a leaf, `feature` is -1 and `remaining` estimates the additional splits its samples need.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    remaining: np.ndarray

    @classmethod
    def grow(cls, samples: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        """Split `samples` at random until each is isolated, up to the depth of a balanced tree."""
        num_nodes = 2 ** (math.ceil(math.log2(len(samples))) + 1) - 1
        low, high = np.zeros((2, num_nodes, samples.shape[1]))
        tree = cls(
            np.full(num_nodes, -1), np.zeros(num_nodes), low, high, np.zeros(num_nodes)
        )
        stack = [(0, samples)]
        while stack:
            node, node_samples = stack.pop()
            low[node], high[node] = node_samples.min(axis=0), node_samples.max(axis=0)
            extent = high[node] - low[node]
            if 2 * node + 1 >= num_nodes or not extent.any():
                tree.remaining[node] = average_path_length(len(node_samples))
                continue
            feature = rng.choice(len(extent), p=extent / extent.sum())
            max_threshold = np.nextafter(high[node, feature], -np.inf)
            threshold = min(
                rng.uniform(low[node, feature], high[node, feature]), max_threshold
            )
            tree.feature[node], tree.cut[node] = feature, threshold
            above = node_samples[:, feature] > threshold
            stack += [
                (2 * node + 1, node_samples[~above]),
                (2 * node + 2, node_samples[above]),
            ]
        return tree

    def path_lengths(self, samples: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each sample."""
        extent = (self.high - self.low).sum(axis=1)
        lengths = np.zeros(len(samples))
        index = np.arange(len(samples))
        node = np.zeros(len(samples), int)
        p_reach = np.ones(len(samples))
        while len(index):
            active = samples[index]
            box_distance = np.abs(
                active - active.clip(self.low[node], self.high[node])
            ).sum(axis=1)
            p_isolate = box_distance / np.maximum(
                box_distance + extent[node], np.finfo(float).tiny
            )
            is_internal = self.feature[node] >= 0
            leaf_length = p_isolate + (1 - p_isolate) * self.remaining[node]
            lengths[index] += p_reach * np.where(is_internal, 1, leaf_length)
            index = index[is_internal]
            node = node[is_internal]
            p_reach = (p_reach * (1 - p_isolate))[is_internal]
            node = 2 * node + 1 + (samples[index, self.feature[node]] > self.cut[node])
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, each fitted on `rows_per_tree` samples."""

    trees: list[IsolationTree]
    rows_per_tree: int

    @classmethod
    def grow(
        cls, samples: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own subsample. Fewer than two samples give an empty forest."""
        rng = np.random.default_rng(seed)
        size = min(rows_per_tree, len(samples))
        subsamples = (
            rng.choice(samples, size, replace=False)
            for _ in range(trees if size > 1 else 0)
        )
        return cls(
            [IsolationTree.grow(subsample, rng) for subsample in subsamples], size
        )

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]; up to about 0.5 is normal. An empty forest gives 0.5."""
        if not self.trees:
            return np.full(len(samples), 0.5)
        mean_length = sum(tree.path_lengths(samples) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** -(mean_length / average_path_length(self.rows_per_tree))


def average_path_length(num_samples: int) -> float:
    """Return the mean leaf depth of a random binary tree with `num_samples` leaves."""
    return 2 * sum(1 / size for size in range(2, num_samples + 1))
