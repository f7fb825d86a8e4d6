"""Least squares, ridge, lasso and elastic net.

A single pass aggregates the cross-products of each fold. Holding out a fold means merging the others,
and a feature set is a submatrix, so that pass covers every algorithm, feature set, fold and penalty.
Tables that are too wide for this fall back to one pass per feature set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from winnowfit.errors import MIN_TRAINING_ROWS
from winnowfit.operators.blocks import Block
from winnowfit.operators.moments import Moments, merge_training_folds
from winnowfit.operators.regressors.base import (
    PREDICTIONS_SCHEMA,
    Learner,
    Predictor,
    Trial,
    get_folds_with_holdout,
    group_trial_indices,
    build_prediction_batch,
)
from winnowfit.operators.regressors.solvers import PenalisedSolver, solve_least_squares
from winnowfit.operators.rows import Rows, SparkRows


def get_l1_ratio(trial: Trial) -> float:
    """Return the L1 fraction of a trial's penalty: 0 for ridge, 1 for lasso."""
    return 0.0 if trial.algo == "RID" else trial.params.get("l1_ratio", 1.0)


def solve(moments: Moments, trial: Trial) -> np.ndarray:
    """Compute a trial's weights and intercept from the moments of its selected features.

    If ``scale_per_fold`` is set, features are standardised using only these moments, which prevents
    leakage from the held-out fold. Weights are always returned in the input units.
    """
    if trial.params.get("scale_per_fold"):
        scale = np.append(moments.summary.scale[:-1], 1)
        unscaled_trial = replace(
            trial, params={**trial.params, "scale_per_fold": False}
        )
        return solve(moments.rescaled(0 * scale, scale), unscaled_trial) / scale
    if trial.algo == "LR":
        return solve_least_squares(moments)
    solver = PenalisedSolver(moments)
    if trial.algo == "RID":
        return solver.ridge(trial.params["alpha"])
    return solver.elastic_net(trial.params["alpha"], get_l1_ratio(trial))


def make_linear_predictor(models: np.ndarray, folds: Sequence[int]) -> Predictor:
    """Build a predictor that applies ``models[fold, trial]`` with one matrix product per fold."""

    def predict(block: Block) -> np.ndarray:
        predictions = np.empty((models.shape[1], len(block)))
        for fold, fold_models in zip(folds, models):
            in_fold = block.fold == fold
            predictions[:, in_fold] = (
                fold_models[:, :-1] @ block.x[in_fold].T + fold_models[:, -1:]
            )
        return predictions

    return predict


class LinearLearner(Learner):
    def models(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> np.ndarray:
        """Fit one model per fold and trial: a weight for each feature of ``rows``, then the intercept."""
        if rows.moments_fit:
            return self._from_shared_moments(rows, trials, folds)
        models = np.zeros((len(folds), len(trials), rows.width + 1))
        for trial_indices in group_trial_indices(trials, lambda trial: trial.columns):
            columns = trials[trial_indices[0]].columns
            reindexed_trials = [
                replace(trials[i], columns=tuple(range(len(columns))))
                for i in trial_indices
            ]
            models[:, *np.ix_(trial_indices, [*columns, -1])] = (
                self._from_shared_moments(rows.select(columns), reindexed_trials, folds)
            )
        return models

    def _from_shared_moments(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> np.ndarray:
        fold_moments = rows.fold_moments()
        problems = list(
            product(
                group_trial_indices(trials, lambda trial: trial.columns),
                range(len(folds)),
            )
        )

        def solve_feature_set(problem: tuple[list[int], int]) -> list[np.ndarray]:
            trial_indices, fold_idx = problem
            selected_moments = {
                fold: m.select(trials[trial_indices[0]].columns)
                for fold, m in fold_moments.items()
            }
            train_moments = merge_training_folds(selected_moments, folds[fold_idx])
            return [solve(train_moments, trials[i]) for i in trial_indices]

        models = np.zeros((len(folds), len(trials), rows.width + 1))
        for (trial_indices, fold_idx), solutions in zip(
            problems, rows.solve_each(solve_feature_set, problems)
        ):
            models[fold_idx][
                np.ix_(trial_indices, [*trials[trial_indices[0]].columns, -1])
            ] = solutions
        return models

    def fit(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> Predictor:
        return make_linear_predictor(self.models(rows, trials, folds), folds)

    def squared_errors(self, rows: Rows, trials: Sequence[Trial]) -> np.ndarray:
        """Compute each fold's squared error from its moments where possible, avoiding a scoring pass."""
        if not rows.moments_fit:
            return super().squared_errors(rows, trials)
        models = self.models(rows, trials, range(rows.folds))
        errors = np.zeros((len(trials), rows.folds))
        for fold, moments in rows.fold_moments().items():
            errors[:, fold] = [moments.squared_error(model) for model in models[fold]]
        return errors


@dataclass(frozen=True)
class RegressionProblem:
    """The feature and target column indices of one regression over unfiltered rows."""

    features: tuple[int, ...]
    target: int

    def view(self, block: Block) -> Block:
        """Select the feature and target columns and drop rows where any of them is non-finite."""
        selected = replace(block.select(self.features), y=block.x[:, self.target])
        return selected.take(
            np.isfinite(selected.x).all(axis=1) & np.isfinite(selected.y)
        )


def predict_problems(
    train_rows: SparkRows,
    scoring_rows: SparkRows,
    problems: Sequence[RegressionProblem],
    trials: Sequence[Trial],
) -> tuple[DataFrame, list[int]]:
    """Fit and score linear models for problems with different row filters, in two scans overall.

    Returns a DataFrame with ``PREDICTIONS_SCHEMA`` and the indices of the problems that had enough
    rows to fit. The ``trial`` column is ``problem_idx * len(trials) + trial_idx``.
    """
    stride = train_rows.folds
    folds = get_folds_with_holdout(train_rows)

    def compute_moments(block: Block) -> Iterator[tuple[int, Moments]]:
        for problem_idx, problem in enumerate(problems):
            for fold, fold_moments in problem.view(block).per_fold(Block.moments):
                yield problem_idx * stride + fold, fold_moments

    moments: dict[int, dict[int, Moments]] = defaultdict(dict)
    size = stride * sum(Moments.size(len(problem.features)) for problem in problems)
    for key, fold_moments in train_rows.totals(compute_moments, size).items():
        moments[key // stride][key % stride] = fold_moments
    row_counts = {
        i: sum(m.summary.count for m in by_fold.values())
        for i, by_fold in moments.items()
    }
    fitted_indices = [
        i for i, count in row_counts.items() if count >= MIN_TRAINING_ROWS
    ]

    def solve_problem(problem_idx: int) -> np.ndarray:
        train_moments = (
            merge_training_folds(moments[problem_idx], fold) for fold in folds
        )
        return np.array([[solve(m, trial) for trial in trials] for m in train_moments])

    models = train_rows.solve_each(solve_problem, fitted_indices)

    def predict_batches(block: Block) -> Iterator[pa.RecordBatch]:
        for problem_idx, problem_models in zip(fitted_indices, models):
            problem_block = problems[problem_idx].view(block)
            for trial_idx, predictions in enumerate(
                make_linear_predictor(problem_models, folds)(problem_block)
            ):
                yield build_prediction_batch(
                    problem_idx * len(trials) + trial_idx, problem_block, predictions
                )

    return scoring_rows.flat_map(predict_batches, PREDICTIONS_SCHEMA), fitted_indices
