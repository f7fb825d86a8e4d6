"""Exact order statistics for many columns, without a global sort or shuffle of the table.

Each target rank is bracketed by two values from its column. Each pass computes cumulative counts at
cut points within every bracket, then narrows it to the values between the two cuts around the rank.
Cuts are spaced both linearly and logarithmically, so any distribution takes at most about sixteen
passes. A smooth one takes about five for 100,000 rows, growing logarithmically with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from winnowfit.errors import InvalidInput
from winnowfit.operators.blocks import Block
from winnowfit.operators.rows import Rows

_CUTS_PER_SPACING = 16
_COLUMNS_PER_PASS = 4096


@dataclass(frozen=True)
class _CutStats:
    """The count and maximum of values <= cut and the minimum of values > cut, per column and cut point."""

    count: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray, cuts: np.ndarray, block: Block) -> _CutStats:
        sorted_values = np.sort(np.column_stack([block.x, block.y]).T[columns])
        count = np.stack(
            [
                column.searchsorted(column_cuts, "right")
                for column, column_cuts in zip(sorted_values, cuts)
            ]
        )
        padded = np.pad(
            sorted_values, ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf)
        )
        flat_indices = count + np.arange(len(padded))[:, None] * padded.shape[1]
        return cls(count, padded.take(flat_indices), padded.take(flat_indices + 1))

    def __add__(self, other: _CutStats) -> _CutStats:
        below = np.maximum(self.below, other.below)
        above = np.minimum(self.above, other.above)
        return _CutStats(self.count + other.count, below, above)

    def brackets(self, ranks: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max values between the two cut points around each rank, per column."""
        cut_indices = np.stack([counts.searchsorted(ranks) for counts in self.count])
        return np.take_along_axis(
            self.above, cut_indices - 1, axis=1
        ), np.take_along_axis(self.below, cut_indices, axis=1)


def compute_order_statistics(rows: Rows, ranks: Sequence[int]) -> np.ndarray:
    """Return the values at the given ranks (1 is the smallest) for each feature, followed by the target."""
    if not all(1 <= rank <= rows.count for rank in ranks):
        raise InvalidInput(f"ranks must lie between 1 and {rows.count}")
    summary = rows.summary()
    low, high = (
        bound[:, None].repeat(len(ranks), axis=1)
        for bound in (summary.low, summary.high)
    )
    while len(columns := np.flatnonzero((low < high).any(axis=1))[:_COLUMNS_PER_PASS]):
        cuts = _cuts(low[columns], high[columns])
        cut_stats = rows.total(partial(_CutStats.of, columns, cuts), 3 * cuts.nbytes)
        low[columns], high[columns] = np.clip(
            cut_stats.brackets(ranks), low[columns], high[columns]
        )
    return low


def _cuts(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return sorted cut points per column. Cuts for ranks that share a bracket are interleaved, and
    a cut at each lower bound guarantees that every bracket shrinks."""
    num_columns, num_ranks = low.shape
    fractions = np.linspace(0, 1, 2 * _CUTS_PER_SPACING * num_ranks + 2)[1:-1].reshape(
        -1, 2, num_ranks
    )

    def interpolate(
        start: np.ndarray, stop: np.ndarray, fraction: np.ndarray
    ) -> np.ndarray:
        start, stop = start[:, None], stop[:, None]
        return (
            (start * (1 - fraction) + stop * fraction)
            .clip(start, stop)
            .reshape(num_columns, -1)
        )

    # A double's bit pattern, read as an integer, grows with the logarithm of its magnitude.
    bits = interpolate(
        *(np.copysign(np.abs(bound).view(np.int64), bound) for bound in (low, high)),
        fractions[:, 0],
    )
    log_cuts = np.copysign(np.abs(bits).astype(np.int64).view(float), bits)
    sentinels = np.tile([-np.inf, np.inf], (num_columns, 1))
    return np.sort(
        np.hstack([sentinels, low, log_cuts, interpolate(low, high, fractions[:, 1])])
    )
