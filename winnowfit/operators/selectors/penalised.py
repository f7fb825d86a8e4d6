"""Lasso and elastic net with the regularization strength chosen by cross-validation.

One pass aggregates the moments of contiguous folds. Each fold's full path and validation error are
computed from those moments, in one task per fold. Tables too wide for this are solved on a working
set of features, which is updated until no excluded feature could lower any objective.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from winnowfit.catalog import DEFAULT_FOLDS
from winnowfit.errors import NothingToFit, SizeLimitError, require_training_rows
from winnowfit.functions.ranking import TIE_TOLERANCE
from winnowfit.operators.blocks import Block
from winnowfit.operators.moments import merge_training_folds
from winnowfit.operators.regressors.base import get_folds_with_holdout
from winnowfit.operators.regressors.solvers import PenalisedSolver
from winnowfit.operators.rows import Rows
from winnowfit.operators.selectors.order import best_first

# Number of log-spaced alphas on the path, and the ratio of the smallest alpha to the largest.
PATH_STEPS = 100
MIN_ALPHA_RATIO = 0.001

_OPTIMALITY_TOLERANCE = 1e-7


@dataclass(frozen=True)
class RegularizationPath:
    """Per-fold mean squared errors and weights fitted on all rows, for each alpha in descending order."""

    alphas: np.ndarray
    fold_mse: np.ndarray
    weights: np.ndarray

    @property
    def best(self) -> int:
        """The index of the alpha with the lowest mean validation error. Ties go to the larger alpha."""
        return int(self.fold_mse.mean(axis=1).argmin())


def fit_regularization_path(
    rows: Rows, l1_ratio: float, scale: bool = True, folds: int = DEFAULT_FOLDS
) -> RegularizationPath:
    """Fit the regularization path, starting from the smallest alpha at which all weights are zero."""
    require_training_rows(rows.count, folds)
    blocks = rows.in_contiguous_folds(folds).measured()
    if scale:
        blocks = blocks.standardized()
    alpha_max = np.abs(blocks.summary().with_target[:-1]).max() / (
        rows.count * l1_ratio
    )
    if not alpha_max:
        raise NothingToFit("no feature is correlated with the target")
    alphas = alpha_max * np.geomspace(1, MIN_ALPHA_RATIO, PATH_STEPS)
    models, fold_mse = (
        _solve_path if blocks.moments_fit else _solve_path_on_working_set
    )(blocks, alphas, l1_ratio)
    return RegularizationPath(alphas, fold_mse, models[-1, :, :-1])


def _solve_path(
    blocks: Rows, alphas: np.ndarray, l1_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return models indexed by fold and alpha (full-data fits last), and validation MSE indexed by alpha and fold."""
    fold_moments = blocks.fold_moments()

    def solve_fold(fold: int) -> tuple[list[np.ndarray], list[float]]:
        solver = PenalisedSolver(merge_training_folds(fold_moments, fold))
        held_out = fold_moments.get(fold)
        models = [solver.elastic_net(alpha, l1_ratio) for alpha in alphas]
        return models, (
            [held_out.squared_error(model) / held_out.summary.count for model in models]
            if held_out
            else []
        )

    models, fold_mse = zip(
        *blocks.solve_each(solve_fold, get_folds_with_holdout(blocks))
    )
    return np.array(models), np.column_stack(fold_mse[:-1])


def _solve_path_on_working_set(
    blocks: Rows, alphas: np.ndarray, l1_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    folds = get_folds_with_holdout(blocks)
    summary = blocks.summary()
    capacity = blocks.moment_capacity
    thresholds = np.outer(
        [merge_training_folds(blocks.fold_summaries(), fold).count for fold in folds],
        alphas * l1_ratio,
    )
    active_set = []
    candidates = best_first(np.abs(summary.with_target[:-1]), TIE_TOLERANCE)
    while len(candidates):
        if len(active_set) >= capacity:
            raise SizeLimitError(
                f"the penalty path uses over {capacity} features; screen them with kbest_f first"
            )
        working_set = sorted([*active_set, *candidates][:capacity])
        models = np.zeros((len(folds), len(alphas), blocks.width + 1))
        models[:, :, [*working_set, -1]], fold_mse = _solve_path(
            blocks.select(working_set), alphas, l1_ratio
        )
        neg_gradients = blocks.total(
            partial(_negative_gradients, models, folds, summary.mean[:-1]),
            models.nbytes,
        )
        kkt_ratios = (np.abs(neg_gradients) / thresholds[:, :, None]).max(axis=(0, 1))
        kkt_ratios[working_set] = 0
        active_set = np.flatnonzero(models[:, :, :-1].any(axis=(0, 1)))
        candidates = [
            i
            for i in best_first(kkt_ratios, TIE_TOLERANCE)
            if kkt_ratios[i] > 1 + _OPTIMALITY_TOLERANCE
        ]
    return models, fold_mse


def _negative_gradients(
    models: np.ndarray, folds: Sequence[int], mean: np.ndarray, block: Block
) -> np.ndarray:
    """Return the negative gradient of each model's squared-error training loss with respect to its weights."""
    residuals = block.y - models[:, :, :-1] @ block.x.T - models[:, :, -1:]
    return (residuals * block.fitted_by(folds)[:, None]) @ (block.x - mean)
