"""Mergeable statistics for a block of rows. The target is always the last column.

Sums are centred on each block's mean and merged with the pairwise update of Chan, Golub and LeVeque
(1983), so large offsets cause no precision loss and constant columns have exactly zero variance.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import TypeVar

import numpy as np

from winnowfit.errors import NothingToFit
from winnowfit.functions.numeric import PERFECT_FIT_GAP


def submatrix(matrix: np.ndarray, indices: Sequence[int]) -> np.ndarray:
    return matrix.take(indices, axis=0).take(indices, axis=1)


@dataclass(frozen=True)
class ColumnSummary:
    """Per-column mean, min, max, centred sum of squares and centred cross-product with the target."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    squares: np.ndarray
    with_target: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> ColumnSummary:
        low, high = values.min(axis=0), values.max(axis=0)
        centred = values - low
        offset = centred.mean(axis=0)
        centred -= offset
        sum_squares = np.einsum("ij,ij->j", centred, centred)
        return cls(
            len(values), low + offset, low, high, sum_squares, centred[:, -1] @ centred
        )

    @staticmethod
    def size(num_features: int) -> int:
        """Return the size in bytes of a summary of ``num_features`` features plus the target."""
        return 40 * (num_features + 1)

    def __add__(self, other: ColumnSummary) -> ColumnSummary:
        count = self.count + other.count
        delta = self.gap_to(other)
        return ColumnSummary(
            count,
            self.mean + (other.mean - self.mean) * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.squares + other.squares + delta * delta,
            self.with_target + other.with_target + delta * delta[-1],
        )

    def gap_to(self, other: ColumnSummary) -> np.ndarray:
        """Return the weighted difference in means, whose products are the correction terms for merged sums."""
        weight = self.count * other.count / (self.count + other.count)
        return (other.mean - self.mean) * np.sqrt(weight)

    def rescaled(self, shift: np.ndarray, scale: np.ndarray) -> ColumnSummary:
        """Return the summary of ``(values - shift) / scale``."""
        mean, low, high = (
            (value - shift) / scale for value in (self.mean, self.low, self.high)
        )
        target_products = self.with_target / (scale * scale[-1])
        return ColumnSummary(
            self.count, mean, low, high, self.squares / scale**2, target_products
        )

    def take(self, columns: Sequence[int]) -> ColumnSummary:
        arrays = (self.mean, self.low, self.high, self.squares, self.with_target)
        return ColumnSummary(self.count, *(array[columns] for array in arrays))

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.squares / self.count)

    @property
    def scale(self) -> np.ndarray:
        """Standardization divisors: the standard deviation, or 1 for a constant column."""
        return np.where(self.squares > 0, self.std, 1.0)

    def correlations(self) -> np.ndarray:
        """Return each feature's Pearson correlation with the target, or NaN if either is constant."""
        norms = np.sqrt(np.where(self.squares > 0, self.squares, np.nan))
        return np.clip(self.with_target / (norms * norms[-1]), -1, 1)[:-1]

    def f_scores(self) -> np.ndarray:
        """Return each feature's F statistic against the target, or infinity for a perfect fit."""
        r_squared = self.correlations() ** 2
        scores = (
            r_squared / np.maximum(1 - r_squared, PERFECT_FIT_GAP) * (self.count - 2)
        )
        return np.where(1 - r_squared < PERFECT_FIT_GAP, np.inf, scores)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear model: a column summary and all centred cross-products."""

    summary: ColumnSummary
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        summary = ColumnSummary.of(values)
        centred = values - summary.mean
        return cls(summary, centred.T @ centred)

    @staticmethod
    def size(num_features: int) -> int:
        """Return the size in bytes of the moments of ``num_features`` features plus the target."""
        return 8 * (num_features + 1) * (num_features + 6)

    def __add__(self, other: Moments) -> Moments:
        delta = self.summary.gap_to(other.summary)
        scatter = np.outer(delta, delta)
        scatter += self.scatter
        scatter += other.scatter
        return Moments(self.summary + other.summary, scatter)

    def __reduce__(self) -> tuple:
        """Serialize only the lower triangle of the scatter matrix, since it is symmetric."""
        return _moments_from_triangle, (
            self.summary,
            self.scatter[np.tri(len(self.scatter), dtype=bool)],
        )

    def rescaled(self, shift: np.ndarray, scale: np.ndarray) -> Moments:
        return Moments(
            self.summary.rescaled(shift, scale), self.scatter / np.outer(scale, scale)
        )

    def select(self, feature_indices: Sequence[int]) -> Moments:
        """Return the moments of the selected features and the target."""
        columns = [*feature_indices, -1]
        return Moments(self.summary.take(columns), submatrix(self.scatter, columns))

    def squared_error(self, coefs: np.ndarray) -> float:
        """Return the sum of squared errors on these rows. ``coefs`` holds the weights, then the intercept."""
        residual_coefs = np.append(coefs[:-1], -1.0)
        bias = residual_coefs @ self.summary.mean + coefs[-1]
        return (
            max(residual_coefs @ self.scatter @ residual_coefs, 0.0)
            + self.summary.count * bias**2
        )

    def feature_correlations(self) -> np.ndarray:
        """Return the feature correlation matrix, with NaN where either feature is constant."""
        sum_squares = np.diag(self.scatter)[:-1]
        norms = np.sqrt(np.where(sum_squares > 0, sum_squares, np.nan))
        corr = self.scatter[:-1, :-1] / np.outer(norms, norms)
        return np.where(1 - corr**2 < PERFECT_FIT_GAP, np.sign(corr), corr)


def _moments_from_triangle(summary: ColumnSummary, triangle: np.ndarray) -> Moments:
    lower_mask = np.tri(len(summary.mean), dtype=bool)
    scatter = np.empty(lower_mask.shape)
    scatter[lower_mask] = scatter.T[lower_mask] = triangle
    return Moments(summary, scatter)


Mergeable = TypeVar("Mergeable", ColumnSummary, Moments)


def merge_statistics(partials: Iterable[Mergeable]) -> Mergeable:
    partials = list(partials)
    if not partials:
        raise NothingToFit("no rows are left to fit a model on")
    return reduce(add, partials)


def merge_training_folds(
    stats_by_fold: Mapping[int, Mergeable], held_out_fold: int
) -> Mergeable:
    """Merge the statistics of all folds except ``held_out_fold``."""
    return merge_statistics(
        stats_by_fold[fold] for fold in sorted(stats_by_fold) if fold != held_out_fold
    )
