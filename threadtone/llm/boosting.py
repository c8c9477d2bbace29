"""Histogram-based gradient-boosted trees for binary classification, stored and scored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters.

    ``max_examples`` caps the number of labelled documents collected for training. Above the cap,
    the documents with the smallest ID hashes are sampled. Scoring always covers every document.
    """

    max_examples: int = 50_000
    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.25
    bins: int = 128
    min_leaf_examples: int = 2
    min_gain: float = 0.5
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. A row goes to ``left``, or ``left + 1`` if its feature exceeds ``threshold``.

    Leaves point to themselves and have an infinite threshold, so all rows can take the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized across rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _logistic(self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: np.ndarray,
    config: BoostingConfig,
) -> Forest:
    """Fit an ensemble by minimizing logistic loss with Newton steps. With no examples, it always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    builder = _TreeBuilder(features, directions, config)
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    roots = [builder.add_leaf(prior)]
    log_odds = np.full(len(labels), prior)
    for _ in range(config.trees):
        probabilities = _logistic(log_odds)
        root, updates = builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
        roots.append(root)
        log_odds += updates
    return Forest(
        *map(np.array, zip(*builder.nodes, strict=True)), np.array(roots), config.depth
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Choose bin edges from the midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    quantiles = np.searchsorted(
        np.cumsum(counts[:-2]), np.linspace(0, len(values), max_bins * 3 // 4 + 1)[1:-1]
    )
    return midpoints[
        np.union1d(
            quantiles, np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
        )
    ]


class _TreeBuilder:
    """Builds trees and appends them to ``nodes`` as (feature, threshold, left, value) tuples."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, config: BoostingConfig
    ):
        self._directions = directions
        self._settings = config
        self._edges = [_compute_bin_edges(column, config.bins) for column in features.T]
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._edges, features.T, strict=True)
        ]
        self._binned = np.array(binned, np.min_scalar_type(config.bins))
        self.nodes: list[tuple[int, float, int, float]] = []

    def add_leaf(self, value: float) -> int:
        self.nodes.append((0, np.inf, len(self.nodes), value))
        return len(self.nodes) - 1

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Fit one tree and return its root index and its output for every example."""
        rate = self._settings.learning_rate
        updates = np.zeros(len(gradients))
        value = -gradients.sum() / (hessians.sum() + self._settings.l2)
        root = self.add_leaf(rate * value)
        stack = [(root, np.arange(len(gradients)), 0, value, -np.inf, np.inf)]
        while stack:
            node, rows, depth, value, low, high = stack.pop()
            split = depth < self._settings.depth and self._best_split(
                rows, gradients, hessians, value, low, high
            )
            if not split:
                updates[rows] = rate * value
                continue
            feature, edge, values = split
            self.nodes[node] = (
                feature,
                self._edges[feature][edge],
                len(self.nodes),
                0.0,
            )
            goes_right = self._binned[feature, rows] > edge
            midpoint = values.mean()
            for side, child_rows, child_value in zip(
                (-1, 1), (rows[~goes_right], rows[goes_right]), values
            ):
                # After a constrained split, bound each subtree's values at the midpoint to preserve monotonicity.
                direction = side * self._directions[feature]
                bounds = (
                    midpoint if direction > 0 else low,
                    midpoint if direction < 0 else high,
                )
                stack.append(
                    (
                        self.add_leaf(rate * child_value),
                        child_rows,
                        depth + 1,
                        child_value,
                        *bounds,
                    )
                )
        return root, updates

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        value: float,
        low: float,
        high: float,
    ) -> tuple[int, int, np.ndarray] | None:
        """Return the feature, bin edge and two leaf values of the highest-gain split, or None if none qualifies.

        Leaf values are clipped to ``[low, high]``.
        """
        config = self._settings
        weights = (gradients[rows], hessians[rows], None)
        columns = (column[rows].astype(np.intp) for column in self._binned)
        histograms = np.array(
            [
                [np.bincount(bins, weight, config.bins) for weight in weights]
                for bins in columns
            ]
        )
        left = histograms.cumsum(axis=2)
        gradient, hessian, counts = np.stack([left, left[:, :, -1:] - left]).transpose(
            2, 0, 1, 3
        )

        def loss(
            gradient: np.ndarray, hessian: np.ndarray, step: np.ndarray | float
        ) -> np.ndarray:
            return gradient * step + (hessian + config.l2) * step**2 / 2

        values = np.clip(-gradient / (hessian + config.l2), low, high)
        gains = loss(weights[0].sum(), weights[1].sum(), value) - loss(
            gradient, hessian, values
        ).sum(axis=0)
        is_monotonic = self._directions[:, None] * (values[1] - values[0]) >= 0
        gains[
            ~is_monotonic | (counts.min(axis=0) < max(config.min_leaf_examples, 1))
        ] = -np.inf
        feature, edge = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (feature, edge, values[:, feature, edge])
            if gains[feature, edge] > config.min_gain
            else None
        )
