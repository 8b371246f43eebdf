"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tapetone.llm.arrays import sigmoid

_NODE_DTYPE = np.dtype(
    [("feature", "i8"), ("threshold", "f8"), ("left", "i8"), ("value", "f8")]
)


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_curvature: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored in one set of arrays, indexed by node.

    A row goes to ``left`` if its feature is at most ``threshold``, otherwise to ``left + 1``. A leaf
    has an infinite threshold and is its own left child, so traversal can be vectorised over all
    rows and trees with a fixed number of steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
        settings: BoostingSettings = BoostingSettings(),
    ) -> BoostedTrees:
        """Fit by Newton boosting on the log loss. With no rows, the model always predicts 0.5.

        ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing
        in that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
        """
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        nodes: list[tuple] = []
        roots = []
        if len(labels):
            builder = _TreeBuilder(features, monotone_constraints, settings, nodes)
            margins = np.full(len(labels), bias)
            for _ in range(settings.trees):
                roots.append(len(nodes))
                probs = sigmoid(margins)
                margins += builder.add_tree(probs - labels, probs * (1 - probs))
        node_table = np.array(nodes, _NODE_DTYPE)
        columns = (node_table[name].copy() for name in _NODE_DTYPE.names)
        return cls(bias, settings.depth, np.array(roots, np.int64), *columns)


class _TreeBuilder:
    """Builds trees from histograms of quantile bins, appending them to ``nodes``."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: Sequence[int],
        settings: BoostingSettings,
        nodes: list[tuple],
    ):
        self._settings, self._nodes = settings, nodes
        self._directions = np.array(monotone_constraints)[:, None]
        self._edges = np.quantile(
            features, np.arange(1, settings.bins) / settings.bins, axis=0
        ).T
        self._bins = np.stack([*map(np.searchsorted, self._edges, features.T)])

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Build one tree and return its contribution to each row's margin."""
        nodes = self._nodes
        margin_updates = np.zeros(len(gradients))
        stack = [(len(nodes), np.arange(len(gradients)), 0, -np.inf, np.inf)]
        nodes.append(())
        while stack:
            node, rows, depth, lower, upper = stack.pop()
            grad_hess = gradients[rows], hessians[rows]
            can_split = depth < self._settings.depth
            split = (
                self._best_split(rows, grad_hess, lower, upper) if can_split else None
            )
            if split is None:
                weight, _ = self._leaf(*map(np.sum, grad_hess), lower, upper)
                margin_updates[rows] = value = self._settings.learning_rate * weight
                nodes[node] = (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            nodes[node] = (feature, self._edges[feature, split_bin], len(nodes), 0.0)
            # To preserve monotonicity, a constrained split bounds each subtree's leaf weights
            # at the midpoint of the two child weights.
            constraint = self._directions[feature, 0]
            split_bounds = [(lower, midpoint), (midpoint, upper)]
            child_bounds = (
                split_bounds[::constraint] if constraint else [(lower, upper)] * 2
            )
            left_mask = self._bins[feature, rows] <= split_bin
            for mask, bounds in zip((left_mask, ~left_mask), child_bounds, strict=True):
                stack.append((len(nodes), rows[mask], depth + 1, *bounds))
                nodes.append(())
        return margin_updates

    def _best_split(
        self, rows: np.ndarray, grad_hess: tuple, lower: float, upper: float
    ) -> tuple | None:
        bins = self._bins[:, rows]
        num_bins = self._settings.bins
        cumulative = np.cumsum(
            [[np.bincount(b, stat, num_bins) for b in bins] for stat in grad_hess],
            axis=2,
        )
        total = cumulative[:, :, -1:]
        left = cumulative[:, :, :-1]
        right = total - left
        left_weight, left_gain = self._leaf(*left, lower, upper)
        right_weight, right_gain = self._leaf(*right, lower, upper)

        is_valid = np.minimum(left[1], right[1]) >= self._settings.min_leaf_curvature
        is_valid &= self._directions * (right_weight - left_weight) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - self._leaf(*total, lower, upper)[1], 0.0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_weight[best] + right_weight[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _leaf(self, gradient, hessian, lower: float, upper: float) -> tuple:
        """Return the optimal leaf weight within the bounds, and the resulting loss reduction."""
        regularized_hessian = hessian + self._settings.l2
        weight = np.clip(-gradient / regularized_hessian, lower, upper)
        return weight, -(gradient * weight + 0.5 * regularized_hessian * weight**2)
