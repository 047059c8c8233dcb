"""Ridge regression, gradient boosting and random forests for a single series of a few hundred days.

MLlib launches several Spark jobs per boosted tree, and a backtest needs thousands of trees with only a few
hundred rows each. These models are therefore fitted in parallel inside Spark tasks; see ``fitting``.
"""

from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from vigia.domain import SEED

# Quantile of the absolute residuals at which Huber loss clips them, limiting the influence of outliers.
HUBER_QUANTILE = 0.9


def _empty_array() -> np.ndarray:
    return np.empty(0)


@dataclass
class Model:
    """A fitted model: an intercept plus a linear term or a sum of complete binary trees stored in level order."""

    intercept: float
    weights: np.ndarray = field(default_factory=_empty_array)
    depth: int = 0
    split_features: np.ndarray = field(default_factory=_empty_array)
    split_values: np.ndarray = field(default_factory=_empty_array)
    leaves: np.ndarray = field(default_factory=_empty_array)
    importances: np.ndarray = field(default_factory=_empty_array)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.depth == 0:
            return self.intercept + (x * self.weights).sum(axis=1)
        n_splits = 2**self.depth - 1
        tree = np.arange(len(self.leaves) // (n_splits + 1))[:, None]
        node = np.zeros((len(tree), len(x)), dtype=int)
        for _ in range(self.depth):
            split_idx = tree * n_splits + node
            node = (
                2 * node
                + 1
                + (
                    x[np.arange(len(x)), self.split_features[split_idx]]
                    > self.split_values[split_idx]
                )
            )
        return self.intercept + self.leaves[
            tree * (n_splits + 1) + node - n_splits
        ].sum(axis=0)


class _TreeBuilder:
    """Build and accumulate fixed-depth least-squares trees, level by level, on a shared feature matrix."""

    def __init__(self, x: np.ndarray, depth: int, min_leaf: int):
        self.x = x
        self.depth = depth
        self.min_leaf = min_leaf
        cuts = [self._cuts(column) for column in x.T]
        self.cut_values = np.concatenate(cuts)
        self.cut_features = np.repeat(
            np.arange(len(cuts)), [len(edges) for edges in cuts]
        )
        bin_offsets = np.searchsorted(self.cut_features, np.arange(len(cuts)))
        self.bins = bin_offsets + np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(cuts, x.T)]
        )
        self.chosen: list[np.ndarray] = []
        self.gains = np.zeros(len(cuts))

    @staticmethod
    def _cuts(column: np.ndarray) -> np.ndarray:
        """Return split thresholds: midpoints of adjacent distinct values, then infinity, which sends all rows left."""
        values = np.unique(column)
        return np.append((values[:-1] + values[1:]) / 2, np.inf)

    def grow(self, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Add one tree and return the leaf index of each row."""
        node = np.zeros(len(target), dtype=int)
        for level in range(self.depth):
            n_left, n_total = self._left_and_total(node, 2**level, weight)
            left_sum, total_sum = self._left_and_total(node, 2**level, weight * target)
            is_valid = (n_left >= self.min_leaf) & (n_total - n_left >= self.min_leaf)
            numerator = (left_sum * n_total - total_sum * n_left) ** 2
            gain = np.divide(
                numerator,
                n_left * (n_total - n_left) * n_total,
                np.zeros_like(numerator),
                where=is_valid,
            )
            should_split = gain.max(axis=1) > 1e-9
            cut = np.where(should_split, gain.argmax(axis=1), -1)
            np.add.at(
                self.gains, self.cut_features[cut], should_split * gain.max(axis=1)
            )
            self.chosen.append(cut)
            node = 2 * node + (
                self.x[np.arange(len(node)), self.cut_features[cut[node]]]
                > self.cut_values[cut[node]]
            )
        return node

    def _left_and_total(
        self, node: np.ndarray, nodes: int, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each node, the sum of ``values`` to the left of each threshold and the total sum."""
        flat_bins = (node[:, None] * len(self.cut_values) + self.bins).ravel()
        histogram = np.bincount(
            flat_bins, values.repeat(self.x.shape[1]), nodes * len(self.cut_values)
        )
        total = np.bincount(node, values, nodes)[:, None]
        return (
            histogram.reshape(nodes, -1).cumsum(axis=1) - self.cut_features * total,
            total,
        )

    def model(self, intercept: float, leaves: list[np.ndarray]) -> Model:
        cut_indices = np.concatenate(self.chosen)
        return Model(
            intercept,
            depth=self.depth,
            split_features=self.cut_features[cut_indices],
            split_values=self.cut_values[cut_indices],
            leaves=np.concatenate(leaves),
            importances=self.gains / (self.gains.sum() or 1),
        )


class NaiveForecaster:
    """Naive baseline that returns its single input feature as the prediction."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Model:
        return Model(0.0, np.ones(1))


@dataclass(frozen=True)
class Ridge:
    """Least-squares regression with L2 regularization. The intercept is not penalized."""

    penalty: float = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> Model:
        centred = x - x.mean(axis=0)
        weights = np.linalg.solve(
            centred.T @ centred + self.penalty * np.eye(x.shape[1]), centred.T @ y
        )
        return Model(y.mean() - x.mean(axis=0) @ weights, weights)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting with squared loss or, if ``robust``, Huber loss (Friedman, 2001)."""

    trees: int
    depth: int
    rate: float
    robust: bool = False
    min_leaf: int = 1

    def fit(self, x: np.ndarray, y: np.ndarray) -> Model:
        builder = _TreeBuilder(x, self.depth, self.min_leaf)
        n_leaves = 2**self.depth
        intercept = np.median(y) if self.robust else y.mean()
        residual, leaves = y - intercept, []
        for _ in range(self.trees):
            delta = (
                np.quantile(abs(residual), HUBER_QUANTILE) if self.robust else np.inf
            )
            leaf = builder.grow(residual.clip(-delta, delta), np.ones(len(y)))
            leaf_medians = np.zeros(n_leaves)
            for leaf_idx in np.unique(leaf) if self.robust else ():
                leaf_medians[leaf_idx] = np.median(residual[leaf == leaf_idx])
            clipped_sums = np.bincount(
                leaf, (residual - leaf_medians[leaf]).clip(-delta, delta), n_leaves
            )
            leaves.append(
                self.rate
                * (
                    leaf_medians
                    + clipped_sums / np.bincount(leaf, minlength=n_leaves).clip(1)
                )
            )
            residual = residual - leaves[-1][leaf]
        return builder.model(intercept, leaves)


@dataclass(frozen=True)
class RandomForest:
    """Ensemble that averages trees fitted on bootstrap samples (Breiman, 2001)."""

    trees: int
    depth: int
    min_leaf: int = 2

    def fit(self, x: np.ndarray, y: np.ndarray) -> Model:
        builder = _TreeBuilder(x, self.depth, self.min_leaf)
        n_leaves = 2**self.depth
        leaves = []
        for weight in np.random.default_rng(SEED).multinomial(
            len(y), np.full(len(y), 1 / len(y)), self.trees
        ):
            leaf = builder.grow(y - y.mean(), weight)
            leaves.append(
                np.bincount(leaf, weight * y, n_leaves)
                / np.bincount(leaf, weight, n_leaves).clip(1)
                / self.trees
            )
        return builder.model(0.0, leaves)


@dataclass(frozen=True)
class Candidate:
    """A learner paired with its feature columns."""

    learner: NaiveForecaster | Ridge | Boosting | RandomForest
    features: tuple[str, ...]

    def inputs(self, rows: pd.DataFrame) -> np.ndarray:
        return rows[list(self.features)].to_numpy(float)

    def fit(self, rows: pd.DataFrame) -> Model:
        """Fit a model with ``real`` as the target, sorting first so the result is independent of row order."""
        rows = rows.sort_values([*self.features, "real"])
        return self.learner.fit(self.inputs(rows), rows["real"].to_numpy(float))
