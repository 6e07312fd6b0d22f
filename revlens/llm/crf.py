"""A linear-chain conditional random field over items described by discrete features.

Every item has the same number of feature slots; a slot holds the number of its active
feature. Sequences lie one after another: ``bounds[i]:bounds[i + 1]`` are the items of
sequence i. Decoding and training step through positions, all sequences at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # previous label x label

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Most probable label of every item (Viterbi); ties go to the lower label."""
        score = np.zeros((len(features), self.weights.shape[1]), np.float32)
        for slot in range(features.shape[1]):
            score += self.weights[features[:, slot]]
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = bounds[:-1][order], sizes[order]
        back = np.zeros(score.shape, np.int8)
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1 if len(sizes) else 1), side="right")
        best = score  # turned into the best score of a path that ends here
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            paths = best[at - 1][:, :, None] + self.moves
            back[at] = paths.argmax(1)
            best[at] += paths.max(1)
        label = np.zeros(len(features), np.int8)
        for t in range(len(active) - 1, -1, -1):
            at = first[:active[t]] + t
            ends = sizes[:active[t]] == t + 1
            label[at[ends]] = best[at[ends]].argmax(1)
            on = at[~ends]
            label[on] = back[on + 1, label[on + 1]]
        return label


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, n_features: int, n_labels: int,
        steps: int = 150, rate: float = 0.15, penalty: float = 1.0) -> ChainModel:
    """Maximise the penalised likelihood of the labels with Adam over all sequences."""
    sizes = np.diff(bounds)
    longest = int(sizes.max(initial=1))
    spot = np.arange(longest) < sizes[:, None]
    item = np.where(spot, bounds[:-1, None] + np.arange(longest), 0)
    size = max(1, len(features))
    weights, moves = np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    seen, pairs = np.zeros_like(weights), np.zeros_like(moves)
    for slot in range(features.shape[1]):
        np.add.at(seen, (features[:, slot], labels), 1)
    inner = np.ones(len(features), bool)
    inner[bounds[:-1][sizes > 0]] = False
    np.add.at(pairs, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
    for step in range(1, steps + 1):
        score = weights[features].sum(1)[item]
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(moves + (score[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(spot[:, t + 1, None], onward, 0)
        last = np.maximum(sizes - 1, 0)
        total = _log_sum(ahead[np.arange(len(sizes)), last], 1)
        chance = np.exp(ahead + behind - total[:, None, None])[spot]
        expected = np.zeros_like(weights)
        for slot in range(features.shape[1]):
            for label in range(n_labels):
                expected[:, label] += np.bincount(features[:, slot], chance[:, label], n_features)
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None] - total[:, None, None, None])
        grads = (seen - expected - penalty * weights, pairs - both[spot[:, 1:]].sum(0) - penalty * moves)
        for x, grad, (mean, square) in zip((weights, moves), grads, state):
            grad = grad / size
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainModel(weights.astype(np.float32), moves.astype(np.float32))
