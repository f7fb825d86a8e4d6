"""Minimum redundancy, maximum relevance (Ding and Peng 2005).

All correlations come from cross-products aggregated in one pass. If the table is too wide for that,
correlations are cached for the current top candidates only, and each cache miss triggers another pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from winnowfit.errors import require_training_rows
from winnowfit.functions.ranking import TIE_TOLERANCE
from winnowfit.operators.moments import merge_statistics
from winnowfit.operators.rows import Rows
from winnowfit.operators.selectors.order import best_first

# Lower bound on absolute correlations, to avoid near-zero denominators in the score.
MIN_REDUNDANCY = 0.001
_ZERO_CORRELATION_TOLERANCE = 1e-14


class SelectedFeature(NamedTuple):
    column: int
    relevance: float
    redundancy: float
    score: float


def select_mrmr_features(rows: Rows, max_features: int) -> list[SelectedFeature]:
    """Greedily select up to ``max_features`` features by F-score divided by mean absolute correlation with
    those already selected. Features that are constant or uncorrelated with the target are excluded.
    """
    require_training_rows(rows.measured().count)
    relevance = rows.summary().f_scores()
    available = np.abs(rows.summary().correlations()) > _ZERO_CORRELATION_TOLERANCE
    selected: list[SelectedFeature] = []
    correlation_cache: dict[int, np.ndarray] = {}
    redundancy_sum = np.zeros(rows.width)
    while len(selected) < max_features and available.any():
        redundancy = redundancy_sum / len(selected) if selected else np.ones(rows.width)
        score = np.where(available, relevance / redundancy, -np.inf)
        column = int(np.argmax(score >= score.max() * (1 - TIE_TOLERANCE)))
        selected.append(
            SelectedFeature(
                column, relevance[column], redundancy[column], score[column]
            )
        )
        available[column] = False
        if column not in correlation_cache:
            correlation_cache = _compute_correlations(
                rows, [column, *best_first(score)]
            )
        redundancy_sum += np.maximum(np.abs(correlation_cache[column]), MIN_REDUNDANCY)
    return selected


def _compute_correlations(
    rows: Rows, candidates: Sequence[int]
) -> dict[int, np.ndarray]:
    """Compute correlations with all features for as many leading ``candidates`` as the memory limit allows."""
    if rows.moments_fit:
        return dict(
            enumerate(
                merge_statistics(rows.fold_moments().values()).feature_correlations()
            )
        )
    columns = candidates[: max(rows.moment_capacity**2 // rows.width, 1)]
    products = rows.standardized().total(
        lambda block: block.x[:, columns].T @ block.x, 8 * len(columns) * rows.width
    )
    return dict(zip(columns, products / rows.count))
