"""Newton's method for low-dimensional objectives that require a table scan per evaluation.

Cost depends on the number of passes rather than the points evaluated in each. Each pass therefore
evaluates a full finite-difference stencil to get the value, gradient and Hessian, and the method
converges in about ten passes.
"""

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 100

_STENCIL_WIDTH = 1e-3
_MAX_STEP_SIZE = 2.0
_MIN_CURVATURE = 1e-8
# Stop when the predicted decrease from the next step falls below this threshold.
_TOLERANCE = 1e-9

Objective = Callable[[np.ndarray], np.ndarray]


class OptimizationResult(NamedTuple):
    """The best point found, with its objective value, pass count and convergence status."""

    point: np.ndarray
    value: float
    passes: int
    converged: bool


def minimize(
    objective: Objective, start: np.ndarray, max_passes: int = MAX_ITERATIONS
) -> OptimizationResult:
    """Minimize from ``start``. ``objective`` takes one point per row and returns a value for each."""
    point = start
    value = np.inf
    step = np.zeros_like(start)
    trust_radius = _MAX_STEP_SIZE
    for passes in range(1, max_passes + 1):
        step_norm = np.linalg.norm(step)
        trial = point + step * trust_radius / max(step_norm, trust_radius)
        trial_value, gradient, hessian = _estimate_derivatives(objective, trial)
        if not (trial_value < value and np.isfinite(hessian).all()):
            trust_radius = min(step_norm or trust_radius, trust_radius) / 4
            continue
        point = trial
        value = trial_value
        trust_radius = min(2 * trust_radius, _MAX_STEP_SIZE)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = -eigenvectors @ (
            gradient @ eigenvectors / np.maximum(np.abs(eigenvalues), _MIN_CURVATURE)
        )
        if -gradient @ step / 2 < _TOLERANCE:
            return OptimizationResult(point, value, passes, converged=True)
    return OptimizationResult(point, value, max_passes, converged=False)


def _estimate_derivatives(
    objective: Objective, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective value and the estimated gradient and Hessian at ``point``.

    Uses central differences along each axis and along the diagonal of each pair of axes.
    """
    num_params, axes = len(point), np.eye(len(point))
    pairs = list(itertools.combinations(range(num_params), 2))
    offsets = _STENCIL_WIDTH * np.vstack([axes, *(axes[i] + axes[j] for i, j in pairs)])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = values[1:].reshape(2, -1)
    second_derivs = (forward + backward - 2 * values[0]) / _STENCIL_WIDTH**2
    hessian = np.diag(second_derivs[:num_params])
    for (i, j), pair_deriv in zip(pairs, second_derivs[num_params:]):
        hessian[i, j] = hessian[j, i] = (
            pair_deriv - second_derivs[i] - second_derivs[j]
        ) / 2
    return (
        float(values[0]),
        (forward - backward)[:num_params] / (2 * _STENCIL_WIDTH),
        hessian,
    )
