"""Gradient-boosted trees for small training sets, compiled to SQL.

Trees are fitted to the logistic loss by second-order steps (Friedman, 2001; Chen and Guestrin,
2016). The resulting SQL expressions can run in any query without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.5
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees whose predictions sum to the log-odds of label 1."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        log_odds += _predict(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin (the sum of the tree predictions) for each feature row."""
    return sum((_predict(tree, features) for tree in trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features_expr: str) -> str:
    """Return the SQL equivalent of `predict_margins` for a feature array expression.

    Nodes are stored in array literals and traversed in a loop, so the query plan does not grow
    with the number of nodes.
    """
    nodes: list[tuple[int, float, int, int, float, int]] = []

    def flatten_tree(tree: Tree) -> int:
        if isinstance(tree, Split):
            low = flatten_tree(tree.low)
            high = flatten_tree(tree.high)
            height = 1 + max(nodes[low][-1], nodes[high][-1])
            nodes.append((tree.feature, tree.threshold, low, high, 0.0, height))
        else:
            # Leaves point to themselves, so every traversal can take the same number of steps.
            nodes.append((0, 0.0, len(nodes), len(nodes), tree, 0))
        return len(nodes) - 1

    roots = [flatten_tree(tree) for tree in trees or [0.0]]
    *columns, heights = zip(*nodes)
    feature, threshold, low, high, value = map(_array_literal, columns)
    child_expr = f"if({features_expr}[{feature}[node]] <= {threshold}[node], {low}[node], {high}[node])"
    leaf_expr = f"aggregate(array_repeat(0, {max(heights)}), root, (node, level) -> {child_expr})"
    return f"aggregate({_array_literal(roots)}, 0D, (so_far, root) -> so_far + {value}[{leaf_expr}])"


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    def score_node(residual_sum, hessian_sum):
        return residual_sum**2 / (hessian_sum + L2_REGULARIZATION)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = score_node(residual_sum, hessian_sum) + MIN_SPLIT_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bin_indices = np.unique(column, return_inverse=True)
        if len(values) > 1:
            low_sums = [
                np.bincount(bin_indices, stats).cumsum()[:-1]
                for stats in (residuals, hessians)
            ]
            scores = score_node(*low_sums) + score_node(
                residual_sum - low_sums[0], hessian_sum - low_sums[1]
            )
            split_idx = scores.argmax()
            if scores[split_idx] > best_score:
                best_score = scores[split_idx]
                best_split = (feature, float(values[split_idx : split_idx + 2].mean()))
    if best_split is None:
        return float(LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION))
    is_low = features[:, best_split[0]] <= best_split[1]
    subtrees = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *subtrees)


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _array_literal(numbers: Sequence[float]) -> str:
    element_type = "int" if isinstance(numbers[0], int) else "double"
    return (
        f"cast(split('{','.join(map(repr, numbers))}', ',') AS array<{element_type}>)"
    )
