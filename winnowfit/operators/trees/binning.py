"""Quantize features into bins and targets into integers for tree training.

Bins are derived from exact row counts per value range. The ranges are refined over a few passes until
none holds more than half the rows of an average bin. Unlike bins from a quantile sketch, these do not
depend on partitioning or merge order, so reruns produce the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from winnowfit.catalog import DEFAULT_BINS
from winnowfit.errors import InvalidInput
from winnowfit.operators.blocks import Block
from winnowfit.operators.rows import Rows

# Bin codes must fit in one byte.
MAX_BINS = 256

_UNITS_PER_DEVIATION = 2**16
_REFINEMENT_FACTOR = 16
_COLUMNS_PER_PASS = 1024


@dataclass(frozen=True)
class ValueRanges:
    """Sorted, disjoint value ranges keyed by ``number``, each with its minimum, maximum and row count."""

    number: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    def __add__(self, other: ValueRanges) -> ValueRanges:
        return ValueRanges(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        ).merged()

    def take(self, indices: np.ndarray | slice) -> ValueRanges:
        return ValueRanges(*(array[indices] for array in vars(self).values()))

    def merged(self) -> ValueRanges:
        """Merge ranges that have the same ``number``."""
        ordered = self.take(self.number.argsort(kind="stable"))
        starts = np.flatnonzero(np.diff(ordered.number, prepend=-1))
        reducers = np.minimum, np.minimum, np.maximum, np.add
        return ValueRanges(
            *(
                ufunc.reduceat(array, starts)
                for ufunc, array in zip(reducers, vars(ordered).values())
            )
        )

    def finer_bounds(self, num_bins: int) -> np.ndarray | None:
        """Return the boundaries for the next refinement pass, or None if the ranges suffice for ``num_bins`` bins."""
        half_bins = 2 * num_bins * self.count / self.count.sum()
        coarse = np.flatnonzero(
            (self.low < self.high) & ((half_bins > 1) | (len(half_bins) <= num_bins))
        )
        if not len(coarse):
            return None
        num_cuts = _REFINEMENT_FACTOR * np.ceil(half_bins[coarse]).astype(int)
        # The irrational offset keeps cut points away from the round numbers common in measured data.
        fraction = (
            np.arange(num_cuts.sum())
            - (num_cuts.cumsum() - num_cuts).repeat(num_cuts)
            + 1 / math.pi
        ) / num_cuts.repeat(num_cuts)
        cut_points = (
            self.low[coarse].repeat(num_cuts) * (1 - fraction)
            + self.high[coarse].repeat(num_cuts) * fraction
        )
        return np.sort(np.concatenate([self.low, cut_points, self.high[coarse]]))

    def in_bins(self, num_bins: int) -> ValueRanges:
        """Return one bin per distinct value if they fit in ``num_bins``, otherwise roughly equal-frequency bins."""
        if len(self.count) <= num_bins:
            return self
        mid_ranks = self.count.cumsum() - self.count / 2
        return replace(
            self, number=(mid_ranks * num_bins // self.count.sum()).astype(int)
        ).merged()

    @property
    def edges(self) -> np.ndarray:
        """Thresholds between consecutive ranges, chosen to separate even adjacent floating-point values."""
        lower, upper = self.high[:-1], self.low[1:]
        midpoints = lower / 2 + upper / 2
        return np.where(midpoints < upper, midpoints, lower)


def compute_value_ranges(
    rows: Rows, columns: Sequence[int], num_bins: int
) -> list[ValueRanges]:
    """Compute per-column value ranges fine enough for ``num_bins`` bins. Column ``rows.width`` is the target."""
    summary = rows.summary()
    full_ranges = ValueRanges(
        np.arange(rows.width + 1),
        summary.low,
        summary.high,
        np.full(rows.width + 1, rows.count),
    )
    by_column = {column: full_ranges.take([column]) for column in columns}
    pending_bounds = {
        column: ranges.finer_bounds(num_bins) for column, ranges in by_column.items()
    }
    while batch := dict(
        [item for item in pending_bounds.items() if item[1] is not None][
            :_COLUMNS_PER_PASS
        ]
    ):
        refined = rows.total(
            partial(_count_by_range, batch), 32 * sum(map(len, batch.values()))
        )
        for column in batch:
            by_column[column] = refined.take(
                slice(*refined.number.searchsorted([column << 32, column + 1 << 32]))
            )
            pending_bounds[column] = by_column[column].finer_bounds(num_bins)
    return list(by_column.values())


def _count_by_range(bounds: Mapping[int, np.ndarray], block: Block) -> ValueRanges:
    values = np.sort(np.column_stack([block.x, block.y]).T[list(bounds)])
    range_ids = [
        (column << 32) + edges.searchsorted(vals, "right")
        for (column, edges), vals in zip(bounds.items(), values)
    ]
    return ValueRanges(
        np.concatenate(range_ids),
        values.ravel(),
        values.ravel(),
        np.ones(values.size, int),
    ).merged()


@dataclass(frozen=True)
class Quantizer:
    """Per-feature bin edges with the fraction of rows below each, plus the target's offset and quantization step."""

    edges: tuple[np.ndarray, ...]
    shares: tuple[np.ndarray, ...]
    origin: float
    unit: float

    @classmethod
    def fit(cls, rows: Rows, max_bins: int = DEFAULT_BINS) -> Quantizer:
        """Fit a quantizer. Bins are cached per table and reused across learners and feature sets."""
        if not 2 <= max_bins <= MAX_BINS:
            raise InvalidInput(
                f"max_bins must lie between 2 and {MAX_BINS}, not {max_bins}"
            )
        table, columns = rows.selected_from()
        return table.once(
            ("coding", max_bins), partial(cls._of_table, table, max_bins)
        ).select(columns)

    @classmethod
    def _of_table(cls, rows: Rows, max_bins: int) -> Quantizer:
        summary = rows.summary()
        binned = [
            ranges.in_bins(max_bins)
            for ranges in compute_value_ranges(rows, range(rows.width), max_bins)
        ]
        cdfs = tuple(ranges.count.cumsum()[:-1] / rows.count for ranges in binned)
        deviation = 2.0 ** round(math.log2(summary.scale[-1]))
        origin = (
            round(summary.mean[-1] / deviation) * deviation
            if summary.std[-1]
            else summary.low[-1]
        )
        return cls(
            tuple(ranges.edges for ranges in binned),
            cdfs,
            origin,
            deviation / _UNITS_PER_DEVIATION,
        )

    def select(self, columns: Sequence[int]) -> Quantizer:
        edges, cdfs = (
            tuple(arrays[column] for column in columns)
            for arrays in (self.edges, self.shares)
        )
        return replace(self, edges=edges, shares=cdfs)

    @property
    def bins(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.edges])

    def codes(self, x: np.ndarray) -> np.ndarray:
        columns = [edges.searchsorted(column) for edges, column in zip(self.edges, x.T)]
        return np.stack(columns, axis=1, dtype=np.uint8, casting="unsafe")

    def codes_at(self, column: int, quantiles: np.ndarray) -> np.ndarray:
        """Return a feature's bin codes at the given quantiles, using a lookup table to avoid most binary searches."""
        cdf = self.shares[column]
        grid_size = 1 << (len(quantiles) // 16).bit_length()
        lookup = cdf.searchsorted(np.arange(grid_size + 1) / grid_size)
        indices = (quantiles * grid_size).astype(int)
        codes = lookup.astype(np.uint8).take(indices)
        ambiguous = np.flatnonzero((np.diff(lookup) > 0).take(indices))
        codes[ambiguous] = cdf.searchsorted(quantiles[ambiguous])
        return codes

    def units(self, y: np.ndarray) -> np.ndarray:
        return np.rint((y - self.origin) / self.unit)

    def coded(self, block: Block) -> Block:
        return replace(block, x=self.codes(block.x), y=self.units(block.y))

    def from_units(self, units: np.ndarray) -> np.ndarray:
        return self.origin + units * self.unit
