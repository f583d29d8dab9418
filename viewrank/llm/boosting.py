"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense rows.

Splits maximize the second-order gain of the logistic loss over feature histograms (Chen and
Guestrin, "XGBoost: a scalable tree boosting system", 2016). Every feature is assumed to be evidence
for label 1, so each split has a monotonic constraint: the right child may not score below the left.
This keeps a few noisy labels from turning the absence of a feature into positive evidence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NUM_TREES = 40
TREE_DEPTH = 3
LEARNING_RATE = 0.3
# L2 regularization on leaf values, which also limits the influence of leaves with few rows.
L2_PENALTY = 1.0

_NUM_BINS = 64


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > thresholds[nodes]
    )


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored as per-level split features and thresholds plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(features), np.int64)
        for split_features, thresholds in self.levels:
            nodes = _route_to_children(features, nodes, split_features, thresholds)
        return self.leaves[nodes]


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return split thresholds between distinct values, padded with infinity (no split)."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    features: np.ndarray,
    thresholds: np.ndarray,
    flat_bins: np.ndarray,
    grad_hess: np.ndarray,
) -> Tree:
    """Fit one tree from flattened (feature, bin) indices and stacked negative gradients and Hessians."""
    nodes, levels = np.zeros(len(features), np.int64), []
    weights = np.repeat(grad_hess, len(thresholds), axis=1)
    for num_nodes in 2 ** np.arange(TREE_DEPTH):
        hist_indices = (nodes[:, None] * thresholds.size + flat_bins).ravel()
        histograms = np.stack(
            [
                np.bincount(hist_indices, weight, num_nodes * thresholds.size)
                for weight in weights
            ]
        )
        left = histograms.reshape(2, num_nodes, *thresholds.shape).cumsum(axis=-1)
        right = left[..., -1:] - left
        left_val, right_val = (
            side[0] / (side[1] + L2_PENALTY) for side in (left, right)
        )
        gain = np.where(
            (left_val <= right_val) | np.isinf(thresholds),
            left[0] * left_val + right[0] * right_val,
            -1,
        )
        split_features, bins = np.divmod(
            gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        levels.append((split_features, thresholds[split_features, bins]))
        nodes = _route_to_children(features, nodes, *levels[-1])
    neg_gradient, hessian = (
        np.bincount(nodes, derivative, 2**TREE_DEPTH) for derivative in grad_hess
    )
    return Tree(levels, LEARNING_RATE * neg_gradient / (hessian + L2_PENALTY))


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees whose summed predictions are the log odds of label 1."""
    thresholds = np.stack([_candidate_thresholds(values) for values in features.T])
    bins = np.column_stack(list(map(np.searchsorted, thresholds, features.T)))
    flat_bins = bins + _NUM_BINS * np.arange(len(thresholds))
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(NUM_TREES):
        probability = 1 / (1 + np.exp(-log_odds))
        grad_hess = np.stack([labels - probability, probability * (1 - probability)])
        trees.append(_grow_tree(features, thresholds, flat_bins, grad_hess))
        log_odds += trees[-1].predict(features)
    return trees


def isotonic_fit(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots."""
    distinct, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for score, total, count in zip(
        distinct, np.bincount(inverse, labels), counts, strict=True
    ):
        min_score = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, pooled_total, pooled_count = pools.pop()
            total, count = total + pooled_total, count + pooled_count
        pools.append((min_score, score, total, count))
    knots = [
        (bound, total / count) for *bounds, total, count in pools for bound in bounds
    ]
    return tuple(np.array(knots or [(0.0, 0.0)]).T)


def _log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum(tree.predict(features) for tree in trees)


@dataclass(frozen=True)
class CalibratedBooster:
    """One ensemble per fold, with a calibration curve mapping their mean log odds to a probability."""

    ensembles: list[list[Tree]]
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> Self:
        """Fit one ensemble per held-out fold, and calibrate on the out-of-fold predictions."""
        ensembles = []
        oof_log_odds = np.zeros(len(labels))
        for fold in np.unique(folds):
            is_held_out = folds == fold
            ensembles.append(
                fit_boosted_trees(features[~is_held_out], labels[~is_held_out])
            )
            oof_log_odds[is_held_out] = _log_odds(ensembles[-1], features[is_held_out])
        return cls(ensembles, isotonic_fit(oof_log_odds, labels))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, or 0 if there was no training data."""
        log_odds = np.zeros(len(features))
        for trees in self.ensembles:
            log_odds += _log_odds(trees, features) / len(self.ensembles)
        return np.interp(log_odds, *self.knots)
