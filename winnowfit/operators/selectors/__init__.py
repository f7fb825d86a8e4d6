"""Registry of feature selection methods.

A selector returns the selected column indices for each requested subset size. Ranking methods order
them best first, so smaller subsets are prefixes of larger ones; other methods use column order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from winnowfit.catalog import (
    DEFAULT_BINS,
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    DEFAULT_SIZES,
    METHODS,
)
from winnowfit.errors import InvalidInput
from winnowfit.operators.regressors.svr import fit_linear_svr
from winnowfit.operators.rows import Rows
from winnowfit.operators.selectors.boosted import compute_boosting_importances
from winnowfit.operators.selectors.boruta import DEFAULT_DEPTH, run_boruta
from winnowfit.operators.selectors.elimination import eliminate_features
from winnowfit.operators.selectors.mrmr import select_mrmr_features
from winnowfit.operators.selectors.penalised import fit_regularization_path
from winnowfit.operators.selectors.relief import compute_relief_weights
from winnowfit.operators.trees.forests import compute_forest_importance

ColumnsBySize = Mapping[int, Sequence[int]]

# These methods need only a single aggregation pass, so they skip the shuffle.
_SINGLE_PASS_METHODS = frozenset({"lasso", "elasticnet", "mrmr", "kbest_f"})


@dataclass(frozen=True)
class SelectionSettings:
    """Feature selection methods, subset sizes and hyperparameters.

    ``scale`` affects lasso, elasticnet and rfe_svm; the other methods are scale-invariant. ``max_bins``
    applies to all tree-based methods. ``boruta_trees=0`` derives the tree count from the feature count.
    ``fill_short_sets`` lets jobs pad a subset, in column order, when a method selects too few features.
    """

    methods: Sequence[str] = METHODS
    sizes: Sequence[int] = DEFAULT_SIZES
    scale: bool = True
    fill_short_sets: bool = True
    seed: int = DEFAULT_SEED
    cv_folds: int = DEFAULT_FOLDS
    max_bins: int = DEFAULT_BINS
    forest_trees: int = 100
    elimination_trees: int = 50
    elimination_step: float = 0.2
    relief_neighbours: int = 100
    relief_precision: float = 0.02
    boruta_trees: int = 0
    boruta_depth: int = DEFAULT_DEPTH
    boruta_max_forests: int = 100

    @property
    def is_iterative(self) -> bool:
        return not _SINGLE_PASS_METHODS.issuperset(self.methods)

    @property
    def needs_moments(self) -> bool:
        return "mrmr" in self.methods

    def check_sizes(self, num_features: int) -> None:
        if not self.sizes or min(self.sizes) < 1 or max(self.sizes) > num_features:
            raise InvalidInput(
                f"set sizes must lie between 1 and the {num_features} features, not {list(self.sizes)}"
            )


Selector = Callable[[Rows, SelectionSettings], ColumnsBySize]

SELECTORS: dict[str, Selector] = {}


def register_selector(method: str) -> Callable[[Selector], Selector]:
    """Return a decorator that registers a selector under the given method key."""

    def decorator(selector: Selector) -> Selector:
        SELECTORS[method] = selector
        return selector

    return decorator


def top_k_sets(ranking: Sequence[int], settings: SelectionSettings) -> ColumnsBySize:
    """Return the top-ranked features for each requested subset size."""
    return {size: ranking[:size] for size in settings.sizes}


@register_selector("rfe_svm")
def _select_rfe_svm(rows: Rows, settings: SelectionSettings) -> ColumnsBySize:
    training_rows = rows.standardized() if settings.scale else rows

    def compute_importances(columns: Sequence[int]) -> np.ndarray:
        return np.abs(fit_linear_svr(training_rows.select(columns)).weights)

    return eliminate_features(
        rows.width, settings.sizes, settings.elimination_step, compute_importances
    )


@register_selector("rfe_rf")
def _select_rfe_forest(rows: Rows, settings: SelectionSettings) -> ColumnsBySize:
    def compute_importances(columns: Sequence[int]) -> np.ndarray:
        return compute_forest_importance(
            rows, columns, settings.elimination_trees, settings.seed, settings.max_bins
        )

    return eliminate_features(
        rows.width, settings.sizes, settings.elimination_step, compute_importances
    )


@register_selector("mrmr")
def _select_mrmr(rows: Rows, settings: SelectionSettings) -> ColumnsBySize:
    selected = select_mrmr_features(rows, max(settings.sizes))
    return top_k_sets([feature.column for feature in selected], settings)


@register_selector("boruta")
def _select_boruta(rows: Rows, settings: SelectionSettings) -> ColumnsBySize:
    tree_params = {"depth": settings.boruta_depth, "max_bins": settings.max_bins}
    result = run_boruta(
        rows,
        settings.boruta_trees,
        settings.boruta_max_forests,
        settings.seed,
        **tree_params,
    )
    return top_k_sets(result.order(), settings)
