"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse rows, in numpy.

``P(level >= k) = logistic(weights . row - thresholds[k - 1])``: all levels share the weights, and
the thresholds are increasing. An L1 penalty keeps the weights sparse. The solver maintains a small
active set of columns, optimises them with proximal Newton steps, and then adds the columns whose
gradient magnitude still exceeds the penalty.
"""

from typing import NamedTuple

import numpy as np

from patronage.llm.texts import segment_ids, iter_batch_ranges

_MAX_ROUNDS, _ADMITTED_PER_ROUND = 16, 40
_NEWTON_STEPS, _PROXIMAL_STEPS = 6, 300
_ENTRIES_PER_BATCH = 1 << 18

# To enter the active set, a column's gradient magnitude must exceed the penalty by this factor.
_SLACK = 1.1


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = weights[self.columns] * self.values
        return np.bincount(segment_ids(self.bounds), products, len(self.bounds) - 1)

    def summed(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the weighted sum of the rows."""
        total = np.zeros(n_features)
        for start, end in iter_batch_ranges(self.bounds, _ENTRIES_PER_BATCH):
            entries = slice(self.bounds[start], self.bounds[end])
            entry_weights = np.repeat(
                row_weights[start:end], np.diff(self.bounds[start : end + 1])
            )
            np.add.at(
                total, self.columns[entries], entry_weights * self.values[entries]
            )
        return total

    def dense(self, columns: np.ndarray, n_features: int) -> np.ndarray:
        """Return the selected columns as a dense matrix. ``columns`` must be sorted ascending."""
        column_mask = np.zeros(n_features, bool)
        column_mask[columns] = True
        entries = np.flatnonzero(column_mask[self.columns])
        matrix = np.zeros((len(self.bounds) - 1, len(columns)))
        rows = np.searchsorted(self.bounds, entries, "right") - 1
        matrix[rows, np.searchsorted(columns, self.columns[entries])] = self.values[
            entries
        ]
        return matrix


def tail_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(level >= k)`` for each margin and level ``k``, plus a final column of zeros."""
    return _sigmoid(margins[:, None] - np.r_[-np.inf, thresholds, np.inf])


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Every level from 0 to the maximum must occur in the data."""
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    weights = np.zeros(n_features)
    thresholds = np.log(cdf / (1 - cdf))
    margins = np.zeros(len(levels))
    for _ in range(_MAX_ROUNDS):
        p_ge, p_gt = _level_tail_probabilities(margins, thresholds, levels)
        abs_grad = np.abs(features.summed(p_ge + p_gt - 1, n_features)) * (weights == 0)
        violators = np.flatnonzero(abs_grad > _SLACK * penalty)
        if not violators.size:
            break
        new_cols = violators[
            np.argsort(-abs_grad[violators], kind="stable")[:_ADMITTED_PER_ROUND]
        ]
        active = np.union1d(np.flatnonzero(weights), new_cols)
        matrix = features.dense(active, n_features)
        weights[active], thresholds = _solve(
            matrix, levels, weights[active], thresholds, penalty
        )
        margins = matrix @ weights[active]
    return weights, thresholds


def negative_log_likelihood(
    margins: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> float:
    """Return the total loss, or infinity if the thresholds are not strictly increasing."""
    cutpoints = np.r_[-np.inf, thresholds, np.inf]
    gaps = np.diff(cutpoints)
    if (gaps <= 0).any():
        return np.inf
    lower = cutpoints[levels]
    upper = cutpoints[levels + 1]
    logistic_loss = np.logaddexp(0, lower - margins) + np.logaddexp(0, margins - upper)
    return float((logistic_loss - np.log(-np.expm1(-gaps))[levels]).sum())


def _solve(
    matrix: np.ndarray,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    n_weights = len(weights)
    params = np.r_[weights, thresholds]
    penalties = np.where(np.arange(len(params)) < n_weights, penalty, 0)

    def objective(x: np.ndarray) -> float:
        return negative_log_likelihood(
            matrix @ x[:n_weights], x[n_weights:], levels
        ) + penalties @ abs(x)

    best_loss = objective(params)
    for _ in range(_NEWTON_STEPS):
        gradient, hessian = _gradient_and_hessian(
            matrix, levels, params[:n_weights], params[n_weights:]
        )
        step = _solve_admm(params, gradient, hessian, penalties) - params
        trials = (params + step / 2**halvings for halvings in range(12))
        new_params = next(
            (trial for trial in trials if objective(trial) < best_loss - 1e-3), None
        )
        if new_params is None:
            break
        params, best_loss = new_params, objective(new_params)
    return params[:n_weights], params[n_weights:]


def _gradient_and_hessian(
    matrix: np.ndarray, levels: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the loss with respect to the weights and thresholds.

    A row's loss is a logistic loss at each cutpoint of its level, plus a term for the gap between.
    """
    p_ge, p_gt = _level_tail_probabilities(matrix @ weights, thresholds, levels)
    n_weights = len(weights)
    one_hot = np.eye(len(thresholds) + 2)[:, 1:-1]
    gradient = np.zeros(n_weights + len(thresholds))
    hessian = 1e-4 * np.eye(len(gradient))
    for cutpoint_idx, prob, residual in (
        (levels, p_ge, p_ge - 1),
        (levels + 1, p_gt, p_gt),
    ):
        active_rows = np.flatnonzero(np.abs(residual) > 1e-7)
        design = np.hstack([matrix[active_rows], -one_hot[cutpoint_idx[active_rows]]])
        gradient += residual[active_rows] @ design
        design *= np.sqrt(prob * (1 - prob))[active_rows, None]
        hessian += design.T @ design
    diff_matrix = np.diff(one_hot[1:-1], axis=0)
    counts = np.bincount(levels)[1:-1]
    gap_grad = np.exp(-np.diff(thresholds)) / -np.expm1(-np.diff(thresholds))
    gradient[n_weights:] -= (counts * gap_grad) @ diff_matrix
    hessian[n_weights:, n_weights:] += (
        diff_matrix.T * (counts * gap_grad * (1 + gap_grad)) @ diff_matrix
    )
    return gradient, hessian


def _solve_admm(
    x0: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic approximation around ``x0`` plus the L1 penalties, using ADMM."""
    rho = 0.03 * np.diag(hessian) + 0.03
    inverse = np.linalg.inv(hessian + np.diag(rho))
    params, dual = x0, np.zeros(len(x0))
    for _ in range(_PROXIMAL_STEPS):
        prox_input = x0 + dual + inverse @ (rho * (params - dual - x0) - gradient)
        params = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - penalties / rho, 0
        )
        dual = prox_input - params
    return params


def _level_tail_probabilities(
    margins: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(level >= k)`` and ``P(level > k)`` for each row's observed level ``k``."""
    cutpoints = np.r_[-np.inf, thresholds, np.inf]
    return _sigmoid(margins - cutpoints[levels]), _sigmoid(
        margins - cutpoints[levels + 1]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
