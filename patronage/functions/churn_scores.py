"""Churn scores and SHAP values computed from feature columns.

Trees are evaluated in NumPy on Arrow batches. As a single SQL expression, their thousands of
branches take longer to plan than to run and are too large for the JVM to compile efficiently.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.vectorized import apply_kernel
from patronage.models.churn import FEATURES, LEAF, LogisticModel, TreeEnsemble, TreeNode

EFFECTS = tuple(f"{feature}_effect" for feature in FEATURES)

_TreeWalk = Callable[[TreeEnsemble, TreeNode, np.ndarray], np.ndarray]


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def logistic_margin(model: LogisticModel) -> Column:
    """Return the log-odds of churn under a logistic model."""
    terms = (
        weight * value for weight, value in zip(model.weights, model.scaling.columns())
    )
    return sum(terms, F.lit(model.intercept))


def tree_margin(trees: TreeEnsemble) -> Column:
    """Return the log-odds of churn as the sum of the row's leaf values across all trees."""
    return apply_kernel(partial(_sum_over_trees, trees, _predict_leaf_values), FEATURES)


def tree_shap_values(trees: TreeEnsemble) -> Column:
    """Return a struct of ``base_value`` and each feature's exact Shapley value, in log-odds."""
    return apply_kernel(
        partial(_shapley_values, trees), FEATURES, ("base_value", *EFFECTS)
    )


def _sum_over_trees(
    trees: TreeEnsemble, walk: _TreeWalk, *columns: np.ndarray
) -> np.ndarray:
    features, total = np.stack(columns), 0.0
    for root in trees.roots:
        representatives, inverse_idx = _deduplicate_by_grid_cell(
            list(trees.splits(root)), features
        )
        total += walk(trees, root, features[:, representatives]).take(
            inverse_idx, axis=-1
        )
    return total


def _deduplicate_by_grid_cell(
    splits: list[TreeNode], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return representative row indexes and a mapping from each row to its representative.

    A tree's thresholds partition feature space into a grid. Rows in the same cell get the same
    result, so only one row per cell needs to be evaluated.
    """
    row_idx = np.arange(features.shape[1])
    grid = [
        {split.threshold for split in splits if split.feature == name}
        for name in FEATURES
    ]
    num_cells = math.prod(len(thresholds) + 1 for thresholds in grid)
    if num_cells > len(row_idx):
        return row_idx, row_idx
    cell_idx = np.zeros(len(row_idx), np.min_scalar_type(num_cells))
    for values, thresholds in zip(features, grid):
        cell_idx *= len(thresholds) + 1
        for threshold in thresholds:
            cell_idx += values < threshold
    representatives = np.zeros(num_cells, int)
    cell_idx = cell_idx.astype(int)
    representatives[cell_idx] = row_idx
    return representatives, cell_idx


def _predict_leaf_values(
    trees: TreeEnsemble, node: TreeNode, features: np.ndarray
) -> np.ndarray:
    if node.feature == LEAF:
        return np.full(features.shape[1], node.leaf_value)
    left_values, right_values = (
        _predict_leaf_values(trees, child, features) for child in trees.children(node)
    )
    return np.where(
        features[FEATURES.index(node.feature)] < node.threshold,
        left_values,
        right_values,
    )


def _expected_leaf_values(
    trees: TreeEnsemble, node: TreeNode, features: np.ndarray
) -> np.ndarray:
    """Return the expected leaf value for every subset of known features.

    The result is indexed by one known/unknown flag per feature, then by row. A split on an unknown
    feature averages its children, weighted by their cover (training weight).
    """
    if node.feature == LEAF:
        return np.full([2] * len(FEATURES) + [features.shape[1]], node.leaf_value)
    axis, (left, right) = FEATURES.index(node.feature), trees.children(node)
    left_values, right_values = (
        _expected_leaf_values(trees, child, features).swapaxes(0, axis)
        for child in (left, right)
    )
    right_values[0] += (
        left.cover / (left.cover + right.cover) * (left_values[0] - right_values[0])
    )
    right_values[1] = np.where(
        features[axis] < node.threshold, left_values[1], right_values[1]
    )
    return right_values.swapaxes(0, axis)


def _shapley_values(trees: TreeEnsemble, *columns: np.ndarray) -> np.ndarray:
    coalition_values = _sum_over_trees(trees, _expected_leaf_values, *columns)
    effects = np.zeros((len(columns), len(columns[0])))
    for permutation in itertools.permutations(range(len(columns))):
        coalition = [0] * len(columns)
        for feature_idx in permutation:
            previous_value = coalition_values[tuple(coalition)]
            coalition[feature_idx] = 1
            effects[feature_idx] += coalition_values[tuple(coalition)] - previous_value
    return np.vstack(
        [coalition_values[(0,) * len(columns)], effects / math.factorial(len(columns))]
    )
