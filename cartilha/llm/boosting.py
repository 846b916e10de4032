"""Gradient-boosted trees and isotonic calibration, for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.2
_LEAF_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3

# Fraction of features sampled per tree, so that correlated features all contribute.
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row with nodes in level order.

    A sample goes to the right child when its feature value exceeds the node's threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of each sample."""
        num_internal = self.features.shape[1]
        tree = np.arange(len(self.leaves))[:, None]
        row = np.arange(len(samples))
        node = np.zeros((len(tree), len(row)), np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return self.base + self.leaves[tree, node - num_internal].sum(axis=0)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, num_trees: int, depth: int
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    num_features = samples.shape[1]
    num_internal = 2**depth - 1
    bin_edges = np.array([_compute_bin_thresholds(column) for column in samples.T])
    bins = np.column_stack(
        [
            cut.searchsorted(column)
            for cut, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    features = np.zeros((num_trees, num_internal), np.int64)
    thresholds = np.full((num_trees, num_internal), np.inf)
    leaves = np.zeros((num_trees, num_internal + 1))
    margins = np.full(len(samples), base_margin)
    rng = np.random.default_rng(0)

    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(num_features)[
            : int(np.ceil(num_features * _FEATURE_FRACTION))
        ]
        positions = np.zeros(len(samples), np.int64)
        for level in range(depth):
            nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
            column, cut, gain = _find_best_splits(
                bins[:, feature_subset], positions, len(nodes), residuals, hessians
            )
            features[tree, nodes] = feature_subset[column]
            thresholds[tree, nodes] = np.where(
                gain > 1e-9, bin_edges[feature_subset[column], cut], np.inf
            )
            node = nodes[positions]
            positions = 2 * positions + (
                samples[np.arange(len(samples)), features[tree, node]]
                > thresholds[tree, node]
            )
        residual_sum, hessian_sum = (
            np.bincount(positions, values, num_internal + 1)
            for values in (residuals, hessians)
        )
        leaves[tree] = _LEARNING_RATE * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
        margins += leaves[tree, positions]
    return BoostedTrees(base_margin, features, thresholds, leaves)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression of labels on margins with the pool adjacent violators algorithm."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for value, positives, count in zip(
        values, np.bincount(inverse, labels), counts, strict=True
    ):
        min_margin = value
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_margin, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_margin, value, positives, count))
    table = np.array(pools)
    return Calibration(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return one threshold per bin: midpoints of adjacent distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    positions: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split for each node in a level as (column, last bin of the left child, gain)."""
    num_features = bins.shape[1]
    hist_indices = (
        (positions[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()
    residual_sum, hessian_sum, count = (
        np.bincount(hist_indices, values, num_nodes * num_features * _BINS)
        .reshape(num_nodes, num_features, _BINS)
        .cumsum(axis=2)
        for values in (
            residuals.repeat(num_features),
            hessians.repeat(num_features),
            None,
        )
    )

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    total_residual = residual_sum[..., -1:]
    total_hessian = hessian_sum[..., -1:]
    gain = (
        score_leaf(residual_sum, hessian_sum)
        + score_leaf(total_residual - residual_sum, total_hessian - hessian_sum)
        - score_leaf(total_residual, total_hessian)
    )
    gain[np.minimum(count, count[..., -1:] - count) < _MIN_LEAF_ROWS] = 0
    gain = gain.reshape(num_nodes, -1)
    return *np.divmod(gain.argmax(axis=1), _BINS), gain.max(axis=1)
