"""Gradient-boosted trees for a yes-or-no question, as plain arrays that a task can apply to the nodes it has parsed."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 20.0
_ROW_SHARE, _FEATURE_SHARE = 0.12, 0.6


class BoostedTrees(NamedTuple):
    """Complete trees in heap order, one per row: the feature and threshold of each split, and each leaf's value."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """The score of each column of a (feature, case) matrix."""
        cases = matrix.shape[1]
        flat = matrix.ravel()
        each = np.arange(cases)
        scores = np.zeros(cases)
        for starts, thresholds, values in zip(
            self.features * cases, self.thresholds, self.values, strict=True
        ):
            nodes = np.ones(cases, np.intp)
            for _ in range(len(values).bit_length() - 1):
                nodes = 2 * nodes + (flat[starts[nodes] + each] > thresholds[nodes])
            scores += values[nodes - len(values)]
        return scores


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    seed: int,
) -> BoostedTrees:
    """Newton boosting of the logistic loss on binned features.

    Each tree sees some of the features, and cases drawn by the size of their gradient and weighted back.
    """
    generator = np.random.default_rng(seed)
    edges = np.quantile(
        matrix, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
    ).T
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, matrix, strict=True)], np.uint8
    )
    edges = np.pad(edges, [(0, 0), (0, 1)], constant_values=np.inf)
    scores, grown = np.zeros(len(labels)), []
    for _ in range(trees):
        probabilities = (1 + np.tanh(scores / 2)) / 2
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        chances = np.minimum(
            _ROW_SHARE * (0.2 + np.abs(gradients) / np.abs(gradients).mean()), 1
        )
        cases = np.flatnonzero(generator.random(len(labels)) < chances)
        offered = generator.permutation(len(matrix))[
            : max(round(_FEATURE_SHARE * len(matrix)), 1)
        ]
        weighted = np.array([gradients[cases], hessians[cases]]) / chances[cases]
        chosen, bins, values = _grow_tree(
            binned[np.ix_(offered, cases)], weighted, depth
        )
        grown.append((offered[chosen], edges[offered[chosen], bins], rate * values))
        scores += BoostedTrees(*(part[None] for part in grown[-1])).log_odds(matrix)
    return BoostedTrees(*map(np.array, zip(*grown, strict=True)))


def _grow_tree(
    binned: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree, level by level, from histograms of the gradients and Hessians per node, feature and bin."""
    count, cases = binned.shape
    features, bins = np.zeros((2, 1 << depth), np.intp)
    cells = binned + _BINS * np.arange(count)[:, None]
    repeated = np.tile(derivatives, count)
    nodes = np.ones(cases, np.intp)
    for width in (1 << level for level in range(depth)):
        places = (cells + (nodes - width) * count * _BINS).ravel()
        sums = np.array(
            [
                np.bincount(places, weights, width * count * _BINS)
                for weights in repeated
            ]
        )
        left = sums.reshape(2, width, count, _BINS).cumsum(axis=-1)
        gains = sum(
            gradient**2 / (hessian + _L2_REGULARIZATION)
            for gradient, hessian in (left, left[..., -1:] - left)
        )
        features[width : 2 * width], bins[width : 2 * width] = np.divmod(
            gains.reshape(width, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (binned[features[nodes], np.arange(cases)] > bins[nodes])
    gradient, hessian = (
        np.bincount(nodes - (1 << depth), weights, 1 << depth)
        for weights in derivatives
    )
    return features, bins, -gradient / (hessian + _L2_REGULARIZATION)
