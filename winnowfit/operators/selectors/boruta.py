"""Boruta (Kursa and Rudnicki 2010): select features that consistently outperform permuted shadow features.

Each forest is trained on all rows and followed by a significance test. Later forests change only
when a feature is rejected, so several are trained speculatively in shared passes, and any that a
rejection invalidates are retrained. The decisions are identical to those of sequential training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from winnowfit.catalog import DEFAULT_BINS
from winnowfit.operators.rows import Rows, SparkRows
from winnowfit.operators.trees.crowns import ForestSpec
from winnowfit.operators.trees.forests import compute_importances_per_forest
from winnowfit.operators.trees.nodes import TreeLimits

DECISIONS = ("confirmed", "tentative", "rejected")
_CONFIRMED, _TENTATIVE, _REJECTED = range(3)

SIGNIFICANCE = 0.05
# Deeper splits only add noise to the importances being compared.
DEFAULT_DEPTH = 7

_LOOKAHEAD_FORESTS = 8
_MIN_SHADOWS = 5


@dataclass(frozen=True)
class BorutaResult:
    """Per-feature decision (an index into ``DECISIONS``), forest count, hit count and total importance."""

    decision: np.ndarray
    forests: np.ndarray
    hits: np.ndarray
    importance: np.ndarray

    def order(self) -> np.ndarray:
        """Rank features by decision (confirmed, tentative, rejected), then by descending mean importance."""
        return np.lexsort(
            (-self.importance / np.maximum(self.forests, 1), self.decision)
        )

    def record(self, active: np.ndarray, importance: np.ndarray) -> None:
        """Record one forest's importances (shadow features last) and test the tentative features."""
        real_importance, shadow_importance = np.split(importance, [len(active)])
        self.forests[active] += 1
        self.hits[active] += real_importance > shadow_importance.max()
        self.importance[active] += real_importance
        tentative = np.flatnonzero(self.decision == _TENTATIVE)
        num_trials = int(self.forests.max())
        self.decision[tentative[_is_significant(self.hits[tentative], num_trials)]] = (
            _CONFIRMED
        )
        self.decision[
            tentative[_is_significant(num_trials - self.hits[tentative], num_trials)]
        ] = _REJECTED


def run_boruta(
    rows: Rows,
    trees: int,
    max_forests: int,
    seed: int,
    depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
) -> BorutaResult:
    """Fit up to ``max_forests`` forests on the non-rejected features and their shadows until none is tentative.

    ``trees=0`` uses ten times the square root of the forest's feature count. ``depth=0`` means unlimited depth.
    """
    counters = (np.zeros(rows.width, dtype) for dtype in (int, int, float))
    result = BorutaResult(np.full(rows.width, _TENTATIVE), *counters)
    lookahead = _LOOKAHEAD_FORESTS if isinstance(rows, SparkRows) else 1
    while (
        num_fitted := int(result.forests.max())
    ) < max_forests and _TENTATIVE in result.decision:
        active = np.flatnonzero(result.decision != _REJECTED)
        params = {
            "columns": tuple(active),
            "shadows": tuple(np.resize(active, max(len(active), _MIN_SHADOWS))),
            "trees": trees or int(10 * math.sqrt(2 * len(active))),
            "max_features": "third",
            "limits": TreeLimits.of({"max_depth": depth}),
        }
        specs = [
            ForestSpec(seed=seed + i, **params)
            for i in range(num_fitted, min(num_fitted + lookahead, max_forests))
        ]
        for importance in compute_importances_per_forest(rows, specs, max_bins):
            result.record(active, importance)
            if (
                _REJECTED in result.decision[active]
                or _TENTATIVE not in result.decision
            ):
                break
    return result


def _is_significant(successes: np.ndarray, num_trials: int) -> np.ndarray:
    """Run upper-tail binomial tests (p=0.5), with Benjamini-Hochberg across features and Bonferroni across trials."""
    pmf = np.array(
        [math.comb(num_trials, k) / 2**num_trials for k in range(num_trials + 1)]
    )
    p_values = np.cumsum(pmf[::-1])[::-1][successes]
    sorted_p = np.sort(p_values)
    significant_p = sorted_p[
        sorted_p <= SIGNIFICANCE * np.arange(1, len(successes) + 1) / len(successes)
    ]
    return p_values <= min(significant_p.max(initial=-1), SIGNIFICANCE / num_trials)
