"""Solvers that fit linear models from moments. Cost scales with the feature count, not the row count.

A model is an array of weights followed by the intercept, which is never penalised.
"""

from __future__ import annotations

import numpy as np

from winnowfit.operators.moments import Moments, submatrix

# Relative threshold below which an eigenvalue, or the difference of two columns, is treated as rounding error.
_NOISE_TOLERANCE = 1e-13
_OPTIMALITY_TOLERANCE = 1e-11
_MAX_STEPS = 10_000
_STEP_LENGTHS = 0.5 ** np.arange(8)


def _with_intercept(moments: Moments, weights: np.ndarray) -> np.ndarray:
    mean = moments.summary.mean
    return np.append(weights, mean[-1] - mean[:-1] @ weights)


def _build_scaled_normal_equations(
    moments: Moments, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normal equations for non-constant ``columns`` scaled to unit norm, and the original norms."""
    norms = np.sqrt(moments.scatter[columns, columns])
    gram = submatrix(moments.scatter, columns) / np.outer(norms, norms)
    return gram, moments.scatter[columns, -1] / norms, norms


def solve_least_squares(moments: Moments) -> np.ndarray:
    """Solve ordinary least squares, returning the minimum-norm solution if the system is rank-deficient."""
    weights = np.zeros(len(moments.scatter) - 1)
    non_constant = np.flatnonzero(np.diag(moments.scatter)[:-1])
    gram, rhs, norms = _build_scaled_normal_equations(moments, non_constant)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero = eigenvalues > _NOISE_TOLERANCE * eigenvalues.max(initial=0)
    solution = (
        eigenvectors[:, nonzero]
        @ (rhs @ eigenvectors[:, nonzero] / eigenvalues[nonzero])
        / norms
    )
    # Rank is determined on the scaled features, but the norm is minimised in their original units.
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~nonzero] / norms[:, None])
    weights[non_constant] = solution - null_basis @ (solution @ null_basis)
    return _with_intercept(moments, weights)


class PenalisedSolver:
    """Minimises ``SSE/2 + l1 * sum|w| + l2 * sum(w^2)/2``, warm-starting from the previous solution.

    Duplicate features are solved as one. With an ``l2`` penalty they share its weight equally,
    which is the unique optimum; otherwise the first occurrence gets the full weight.
    """

    def __init__(self, moments: Moments):
        self._moments = moments
        scatter = moments.scatter[:-1, :-1]
        squared_norms = np.diag(scatter)
        is_duplicate = (
            squared_norms[:, None] + squared_norms - 2 * np.abs(scatter)
            <= _NOISE_TOLERANCE * squared_norms
        )
        self._first_twin = is_duplicate.argmax(axis=0)
        self._is_first = self._first_twin == np.arange(len(squared_norms))
        self._sign = np.sign(scatter[self._first_twin, np.arange(len(squared_norms))])
        self._copies = np.bincount(self._first_twin)[self._first_twin]
        self._solved = np.flatnonzero(self._is_first & (squared_norms > 0))
        self._hessian, self._target, self._lengths = _build_scaled_normal_equations(
            moments, self._solved
        )
        self._last = np.zeros(len(self._solved))

    def ridge(self, alpha: float) -> np.ndarray:
        """Minimise ``SSE + alpha * sum(w^2)``."""
        return self._solve(0.0, alpha)

    def elastic_net(self, alpha: float, l1_ratio: float) -> np.ndarray:
        """Minimise ``MSE/2 + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2)/2)``."""
        strength = alpha * self._moments.summary.count
        return self._solve(strength * l1_ratio, strength * (1 - l1_ratio))

    def _solve(self, l1: float, l2: float) -> np.ndarray:
        np.fill_diagonal(
            self._hessian, 1 + l2 / self._copies[self._solved] / self._lengths**2
        )
        if l1:
            self._last = _solve_active_set(
                self._hessian, self._target, l1 / self._lengths, self._last
            )
        else:
            self._last = np.linalg.solve(self._hessian, self._target)
        group_weights = np.zeros(len(self._first_twin))
        group_weights[self._solved] = self._last / self._lengths
        share = self._sign / self._copies if l2 else self._is_first
        return _with_intercept(
            self._moments, group_weights[self._first_twin] * share + 0.0
        )


def _solve_active_set(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Run feature-sign search (Lee et al. 2007), adding and removing multiple active weights per step."""
    weights = initial_weights.copy()
    tolerance = _OPTIMALITY_TOLERANCE * np.abs(rhs).max(initial=0)
    for _ in range(_MAX_STEPS):
        residual = rhs - hessian @ weights
        sign = np.sign(np.where(weights != 0, weights, residual))
        neg_grad = residual - l1 * sign
        violation = np.where(weights != 0, np.abs(neg_grad), neg_grad * sign)
        if violation.max(initial=0) <= tolerance:
            return weights
        free = np.flatnonzero((weights != 0) | (violation > tolerance))
        weights[free] = _solve_with_fixed_signs(
            submatrix(hessian, free), neg_grad[free], sign[free], weights[free]
        )
    raise ArithmeticError("the penalised fit did not converge")


def _solve_with_fixed_signs(
    hessian: np.ndarray, neg_grad: np.ndarray, sign: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Take Newton steps, fixing at zero any weight that would change sign."""
    free = np.arange(len(weights))
    # With more free weights than rows the system is singular; a small damping term keeps it solvable.
    hessian[free, free] += _OPTIMALITY_TOLERANCE
    while True:
        current = weights[free]
        step = np.linalg.solve(hessian, neg_grad)
        crosses_zero = (current + step) * sign < 0
        if not crosses_zero.any():
            weights[free] += step
            return weights
        clamped = crosses_zero & (current == 0)
        if not clamped.any():
            breakpoints = np.divide(
                -current, step, out=np.full(len(step), np.inf), where=crosses_zero
            )
            step_lengths = np.maximum(np.append(_STEP_LENGTHS, 0), breakpoints.min())
            updates = np.where(
                step_lengths >= breakpoints[:, None],
                -current[:, None],
                np.outer(step, step_lengths),
            )
            grad_changes = hessian @ updates
            best = (
                (updates * (grad_changes / 2 - neg_grad[:, None])).sum(axis=0).argmin()
            )
            weights[free] += updates[:, best]
            neg_grad = neg_grad - grad_changes[:, best]
            clamped = step_lengths[best] >= breakpoints
        still_free = np.flatnonzero(~clamped)
        free = free[still_free]
        neg_grad = neg_grad[still_free]
        sign = sign[still_free]
        hessian = submatrix(hessian, still_free)
