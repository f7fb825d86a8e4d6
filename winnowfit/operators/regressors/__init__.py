"""Regressor registry, keyed by algorithm code, and hyperparameter grid search."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

from winnowfit.catalog import (
    ALGORITHMS,
    DEFAULT_PARAMS,
    ALL_ALGORITHMS_KEYWORD,
    GRIDS,
    Grid,
    Params,
    grid_points,
)
from winnowfit.errors import InvalidInput
from winnowfit.operators.regressors.base import Learner, Trial
from winnowfit.operators.regressors.boosting import (
    AdaBoostLearner,
    GradientBoostingLearner,
)
from winnowfit.operators.regressors.bounded_tree import BoundedTreeLearner
from winnowfit.operators.regressors.forest import ForestLearner
from winnowfit.operators.regressors.linear import LinearLearner
from winnowfit.operators.regressors.network import NetworkLearner
from winnowfit.operators.regressors.svr import SvrLearner
from winnowfit.operators.rows import Rows

LINEAR_LEARNER = LinearLearner()

_LEARNERS = {
    "DTR": ForestLearner(),
    "RFR": ForestLearner(),
    "LR": LINEAR_LEARNER,
    "LAS": LINEAR_LEARNER,
    "RID": LINEAR_LEARNER,
    "ENR": LINEAR_LEARNER,
    "SVR": SvrLearner(),
    "MLP": NetworkLearner(),
    "AD": AdaBoostLearner(),
    "GBR": GradientBoostingLearner(),
    "XGB": GradientBoostingLearner(),
}
_TUNED_LEARNERS = {"DTR": BoundedTreeLearner()}


@dataclass(frozen=True)
class Regressor:
    """A regression algorithm. Regressors that share a ``learner`` instance are fitted and scored together."""

    code: str
    learner: Learner
    defaults: Params = field(default_factory=dict)
    grid: Grid = field(default_factory=dict)
    tuned_learner: Learner | None = None

    def learner_for(self, tune: bool) -> Learner:
        return self.tuned_learner if tune and self.tuned_learner else self.learner

    def trial(self, columns: Iterable[int], overrides: Params | None = None) -> Trial:
        return Trial(self.code, tuple(columns), {**self.defaults, **(overrides or {})})


REGRESSORS = {
    code: Regressor(
        code,
        _LEARNERS[code],
        DEFAULT_PARAMS[code],
        GRIDS.get(code, {}),
        _TUNED_LEARNERS.get(code),
    )
    for code in ALGORITHMS
}


def register_regressor(regressor: Regressor) -> None:
    """Register a regressor or replace an existing one, for example to override its defaults or grid."""
    REGRESSORS[regressor.code] = regressor


def get_regressor(code: str) -> Regressor:
    if code not in REGRESSORS:
        raise InvalidInput(
            f"unknown algorithm {code!r}; the codes are {', '.join(REGRESSORS)}"
        )
    return REGRESSORS[code]


def expand_algorithm_codes(codes: Iterable[str]) -> list[str]:
    """Upper-case the codes, expand ``ALL`` and deduplicate. Unknown codes are kept."""
    groups = (
        REGRESSORS if code == ALL_ALGORITHMS_KEYWORD else [code]
        for code in map(str.upper, codes)
    )
    return list(dict.fromkeys(code for group in groups for code in group))


@dataclass(frozen=True)
class GridSearchResult:
    """The trials of one grid with their mean R2 over contiguous folds; NaN where undefined."""

    trials: Sequence[Trial]
    mean_r2: np.ndarray

    @property
    def best(self) -> Trial:
        """The highest-scoring trial. Ties go to the first in grid order."""
        return self.trials[np.nan_to_num(self.mean_r2, nan=-np.inf).argmax()]


def search_grids(
    rows: Rows, learner: Learner, models: Sequence[tuple[Regressor, Sequence[int]]]
) -> list[GridSearchResult]:
    """Cross-validate the full grid of each (regressor, columns) pair, sharing passes over the data."""
    grids = [
        [regressor.trial(columns, params) for params in grid_points(regressor.grid)]
        for regressor, columns in models
    ]
    cv_rows = rows.in_contiguous_folds(rows.folds)
    squared_errors = learner.squared_errors(
        cv_rows, [trial for grid in grids for trial in grid]
    )
    total_sum_squares = np.full(rows.folds, np.nan)
    for fold, summary in cv_rows.fold_summaries().items():
        total_sum_squares[fold] = summary.squares[-1] or np.nan
    # Round so that trials with identical predictions tie regardless of floating-point summation order.
    scores = np.round((1 - squared_errors / total_sum_squares).mean(axis=1), 12)
    end_offsets = np.cumsum([len(grid) for grid in grids])
    return [
        GridSearchResult(grid, grid_scores)
        for grid, grid_scores in zip(grids, np.split(scores, end_offsets))
    ]


def choose_trials(
    rows: Rows,
    learner: Learner,
    models: Sequence[tuple[Regressor, Sequence[int]]],
    tune: bool,
) -> list[tuple[Trial, GridSearchResult | None]]:
    """Return each model's selected trial and its grid search result, which is ``None`` if it was not tuned."""
    tunable_indices = [
        index for index, (regressor, _) in enumerate(models) if tune and regressor.grid
    ]
    results = (
        search_grids(rows, learner, [models[index] for index in tunable_indices])
        if tunable_indices
        else []
    )
    searches = dict(zip(tunable_indices, results))
    return [
        (
            (searches[index].best, searches[index])
            if index in searches
            else (regressor.trial(columns), None)
        )
        for index, (regressor, columns) in enumerate(models)
    ]
