"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and ordered thresholds map the score to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = 500
_LEARNING_RATE = 0.2
# Decay rates (beta1, beta2) for Adam's first and second moment estimates (Kingma and Ba, 2015).
_MOMENTUM, _MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format, storing the row, column and value of each nonzero entry."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.column, self.value * row_weights[self.row], self.shape[1]
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    return -np.diff(
        sigmoid(np.subtract.outer(scores, thresholds)), axis=1, prepend=1, append=0
    )


def loss_gradient(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the summed negative log-likelihood with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[labels], bounds[labels + 1]
    gap_term = 1 / np.expm1(np.minimum(upper - lower, 700))
    grad_lower = sigmoid(lower - scores) + gap_term
    grad_upper = -sigmoid(scores - upper) - gap_term
    grad_bounds = np.bincount(labels, grad_lower, len(bounds)) + np.bincount(
        labels + 1, grad_upper, len(bounds)
    )
    return -(grad_lower + grad_upper), grad_bounds[1:-1]


def fit_ordinal(
    x: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds. Labels must be consecutive integers starting at 0.

    Minimises the negative log-likelihood plus ``penalty * sum(w + w^2)`` using projected Adam. The
    thresholds are parameterised as the first threshold plus log-gaps so that they stay ordered.
    """
    num_features = x.shape[1]
    cum_probs = np.bincount(labels).cumsum()[:-1] / len(labels)
    initial_thresholds = np.log(cum_probs / (1 - cum_probs))
    params = np.concatenate(
        [
            np.zeros(num_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)

    def compute_thresholds() -> np.ndarray:
        return np.append(
            params[num_features], np.exp(params[num_features + 1 :])
        ).cumsum()

    for step in range(1, _STEPS + 1):
        grad_scores, grad_thresholds = loss_gradient(
            x.times(params[:num_features]), labels, compute_thresholds()
        )
        grad_gaps = grad_thresholds[::-1].cumsum()[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        gradient = np.append(
            x.transposed_times(grad_scores) + penalty * (1 + 2 * params[:num_features]),
            grad_gaps,
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:num_features] = params[:num_features].clip(0)
    return params[:num_features], compute_thresholds()
