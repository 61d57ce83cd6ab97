"""Gradient-boosted trees trained on a small dataset and scored as a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal tree node. Rows whose ``feature`` is at most ``cutoff`` go left. Leaves are floats."""

    feature: int
    cutoff: float
    left: "Split | float"
    right: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(sum(_evaluate_tree(tree, features) for tree in self.trees))

    def to_sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the SQL equivalent of :meth:`probability`, given one expression per feature."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            condition = f"{feature_exprs[tree.feature]} <= {tree.cutoff!r}D"
            return (
                f"IF({condition}, {tree_to_sql(tree.left)}, {tree_to_sql(tree.right)})"
            )

        return f"1 / (1 + exp(-({' + '.join(map(tree_to_sql, self.trees))})))"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.35,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees that minimise log loss, using Newton boosting with exact greedy split finding."""
    columns = [np.unique(column, return_inverse=True) for column in features.T]
    margin, trees = np.zeros(len(labels)), []

    def build_tree(
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        remaining_depth: int,
    ):
        g, h = gradient[rows], hessian[rows]
        best_gain = g.sum() ** 2 / (h.sum() + l2_reg) + 0.1
        best_split = None
        for feature, (values, ranks) in enumerate(columns if remaining_depth else ()):
            g_left, h_left = (
                np.bincount(ranks[rows], w, len(values)).cumsum() for w in (g, h)
            )
            gain = g_left**2 / (h_left + l2_reg)
            gain += (g.sum() - g_left) ** 2 / (h.sum() - h_left + l2_reg)
            if gain.max(initial=0) > best_gain:
                best_gain = gain.max()
                best_split = (feature, float(values[gain.argmax()]))
        if best_split is None:
            return round(float(-learning_rate * g.sum() / (h.sum() + l2_reg)), 6)
        goes_left = features[rows, best_split[0]] <= best_split[1]
        children = (
            build_tree(subset, gradient, hessian, remaining_depth - 1)
            for subset in (rows[goes_left], rows[~goes_left])
        )
        return Split(*best_split, *children)

    for _ in range(n_trees):
        p = _logistic(margin)
        trees.append(
            build_tree(np.arange(len(labels)), p - labels, p * (1 - p), max_depth)
        )
        margin += _evaluate_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _evaluate_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    goes_left = features[:, tree.feature] <= tree.cutoff
    return np.where(
        goes_left,
        _evaluate_tree(tree.left, features),
        _evaluate_tree(tree.right, features),
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))
