"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2 = 1.0
_MIN_GAIN = 1e-3
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. A row moves to ``left``, or to ``left + 1`` if its feature exceeds the threshold.

    Leaves have an infinite threshold and point to themselves, so all rows can traverse all trees in ``depth``
    vectorized steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a binary classifier that predicts the probability of label 1.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those with constraint -1.
    With no rows or only one class, the model predicts the smoothed class prior.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(rows, np.asarray(constraints), learning_rate)
    scores = np.full(len(rows), bias)
    roots = []
    for _ in range(num_trees if 0 < labels.sum() < len(labels) else 0):
        predicted = _sigmoid(scores)
        roots.append(
            builder.add_tree(
                predicted - labels, predicted * (1 - predicted), depth, scores
            )
        )
    feature, threshold, left, value = np.array(builder.nodes).reshape(-1, 4).T
    return Forest(
        bias,
        depth,
        np.array(roots, int),
        feature.astype(int),
        threshold,
        left.astype(int),
        value,
    )


class _TreeBuilder:
    """Builds trees from gradient histograms."""

    def __init__(self, rows: np.ndarray, constraints: np.ndarray, learning_rate: float):
        self.nodes: list[tuple] = []
        self._directions = constraints[:, None]
        self._rate = learning_rate
        self._cuts = [_compute_bin_edges(column) for column in rows.T]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, rows.T)
            ],
            np.uint8,
        )

    def add_tree(
        self,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        scores: np.ndarray,
    ) -> int:
        """Build one tree, add its leaf values to ``scores`` in place, and return its root index."""
        root = len(self.nodes)
        self.nodes.append(())
        stack = [(root, np.arange(len(scores)), depth, (-np.inf, np.inf))]
        while stack:
            node, row_indices, remaining_depth, bounds = stack.pop()
            grad_hess = gradients[row_indices], hessians[row_indices]
            if not (
                split := remaining_depth
                and self._best_split(row_indices, *grad_hess, bounds)
            ):
                value = (
                    self._rate
                    * _optimal_leaf_value(
                        grad_hess[0].sum(), grad_hess[1].sum(), bounds
                    )[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                scores[row_indices] += value
                continue
            feature, split_bin, midpoint = split
            self.nodes[node] = (
                feature,
                self._cuts[feature][split_bin],
                len(self.nodes),
                0.0,
            )
            left_mask = self._bins[feature, row_indices] <= split_bin
            # After a monotonic split, no leaf value in the lower subtree may exceed any in the upper subtree.
            split_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            bounds_per_child = {
                1: split_bounds,
                -1: split_bounds[::-1],
                0: [bounds, bounds],
            }[self._directions[feature, 0]]
            for mask, child_bounds in zip((left_mask, ~left_mask), bounds_per_child):
                stack.append(
                    (
                        len(self.nodes),
                        row_indices[mask],
                        remaining_depth - 1,
                        child_bounds,
                    )
                )
                self.nodes.append(())
        return root

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ):
        """Return the best split as (feature, last left bin, mean of child values), or None if the gain is too small."""
        columns = (column[row_indices].astype(np.intp) for column in self._bins)
        histograms = [
            [
                np.bincount(bins, weights, _BINS)
                for weights in (gradients, hessians, None)
            ]
            for bins in columns
        ]
        left = np.cumsum(np.swapaxes(histograms, 0, 1), axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            _optimal_leaf_value(*side[:2], bounds) for side in (left, right)
        )
        is_allowed = self._directions * (right_value - left_value) >= 0
        is_allowed &= np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
        gains = np.where(is_allowed, left_gain + right_gain - left_gain[:, -1:], 0)
        if gains.max() <= _MIN_GAIN:
            return None
        feature = gains.max(axis=1).argmax()
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = tied_bins[len(tied_bins) // 2]
        return feature, split_bin, (left_value + right_value)[feature, split_bin] / 2


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values: half at quantiles, half in the widest gaps, where classes separate."""
    values = np.unique(column)
    if len(values) <= _BINS:
        return (values[:-1] + values[1:]) / 2
    quantile_indices = np.searchsorted(
        values, np.quantile(column, np.linspace(0, 1, _BINS // 2), method="lower")
    )
    gap_indices = np.argsort(np.diff(np.arcsinh(values)))[1 - _BINS // 2 :]
    edge_indices = np.union1d(
        np.minimum(quantile_indices, len(values) - 2), gap_indices
    )
    return (values[edge_indices] + values[edge_indices + 1]) / 2


def _optimal_leaf_value(gradient, hessian, bounds: tuple):
    """Return the leaf value within ``bounds`` that minimizes the loss, and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2), *bounds)
    return value, -(gradient * value + (hessian + _L2) * value**2 / 2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
