"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.vectors import sigmoid

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A tree ensemble stored as node arrays. A row goes to ``left`` if its ``feature`` is at most ``threshold``, and to
    ``left + 1`` otherwise. A leaf has an infinite threshold and is its own left child, so rows stay there.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1. Traversal is level by level, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.25,
    min_leaf_rows: int = 2,
) -> GradientBoostedTrees:
    """Fit a tree ensemble by histogram-based Newton boosting on the logistic loss.

    A constraint of 1 makes the probability non-decreasing in that feature, and -1 makes it non-increasing.
    With no training rows, the model always predicts 0.5.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features, np.array(monotone_constraints), learning_rate, min_leaf_rows
    )
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(num_trees):
        probability = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            probability - labels, probability * (1 - probability), depth
        )
    return GradientBoostedTrees(
        base_margin, depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return bin thresholds near the quantiles, each the midpoint of two adjacent distinct values."""
    unique_values = np.unique(values)
    if len(unique_values) > _NUM_BINS:
        quantiles = np.quantile(
            values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"
        )
        lower_indices = np.unique(
            np.minimum(
                np.searchsorted(unique_values, quantiles), len(unique_values) - 2
            )
        )
        return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2
    return (unique_values[:-1] + unique_values[1:]) / 2


class _TreeBuilder:
    """Builds trees on binned features, storing all nodes in one list of (feature, threshold, left, value)."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        learning_rate: float,
        min_leaf_rows: int,
    ):
        self.nodes: list[tuple | None] = []
        self._directions = constraints
        self._learning_rate = learning_rate
        self._min_leaf_rows = min_leaf_rows
        self._cuts = [_compute_bin_thresholds(column) for column in features.T]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, depth: int
    ) -> np.ndarray:
        """Append a tree and return its leaf value for each row.

        When splitting on a constrained feature, the midpoint of the child values bounds the leaves of both subtrees.
        """
        values = np.zeros(len(gradient))
        stack = [(len(self.nodes), np.arange(len(gradient)), depth, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, remaining_depth, bounds = stack.pop()
            split = (
                self._best_split(rows, gradient[rows], hessian[rows], bounds)
                if remaining_depth
                else None
            )
            if split is None:
                value = (
                    self._learning_rate
                    * _compute_newton_step(
                        gradient[rows].sum(), hessian[rows].sum(), bounds
                    )[0]
                )
                values[rows], self.nodes[node] = value, (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self._directions[feature]
            ]
            left = len(self.nodes)
            goes_left = self._bins[feature, rows] <= split_bin
            self.nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            stack.append((left, rows[goes_left], remaining_depth - 1, child_bounds[0]))
            stack.append(
                (left + 1, rows[~goes_left], remaining_depth - 1, child_bounds[1])
            )
        return values

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the highest-gain valid split as (feature, last left bin, midpoint of child values), or None."""
        bins = self._bins[:, rows]
        histograms = [
            [np.bincount(column, weights, _NUM_BINS) for column in bins]
            for weights in (gradient, hessian, None)
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = _compute_newton_step(left[0], left[1], bounds)
        right_value, right_gain = _compute_newton_step(right[0], right[1], bounds)
        is_valid = np.minimum(left[2], right[2]) >= self._min_leaf_rows
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(
            is_valid,
            left_gain
            + right_gain
            - _compute_newton_step(gradient.sum(), hessian.sum(), bounds)[1],
            0,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )


def _compute_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    curvature = hessian + _L2_REGULARIZATION
    value = np.clip(-gradient / curvature, *bounds)
    return value, -value * (gradient + curvature * value / 2)
