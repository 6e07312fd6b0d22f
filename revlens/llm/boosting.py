"""Gradient-boosted trees for two classes, on features cut into a few levels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray  # a value above the limit goes right
    leaves: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the second class for every row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees one after another to the gradient of the logistic loss; ``x`` holds levels from 0."""
    levels, inner = int(x.max(initial=0)) + 1, 2**depth - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), levels)
    leaves, score = np.zeros((trees, inner + 1)), np.zeros(len(x))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve, node = y - chance, chance * (1 - chance), np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = np.zeros((x.shape[1], width, levels))
            for f in range(x.shape[1]):
                cell = (node - first) * levels + x[:, f]
                g, h = (np.bincount(cell, v, width * levels).reshape(width, levels).cumsum(1) for v in (slope, curve))
                gains[f] = g**2 / (h + penalty) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + penalty)
            best = gains.transpose(1, 0, 2).reshape(width, -1).argmax(1)
            features[tree, first:first + width], limits[tree, first:first + width] = best // levels, best % levels
            node = 2 * node + 1 + (x[np.arange(len(x)), features[tree, node]] > limits[tree, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaves[tree] = rate * g / (h + penalty)
        score += leaves[tree, node - inner]
    return BoostedTrees(features, limits, leaves)
