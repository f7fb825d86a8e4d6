"""Bounded batches of sample rows, stored as NumPy arrays and processed one at a time per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from winnowfit.operators.moments import Moments, ColumnSummary

T = TypeVar("T")

MAX_BLOCK_CELLS = 2**22

# Fold ID of the holdout set. The model for fold f is fitted on all training rows outside f and
# predicts the rows in f, so the holdout model is the refit on the full training set.
HOLDOUT = -1

# Increment and multipliers of the SplitMix64 hash.
_MIX_STEP = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
# Bootstrap counts above this are rare, so later iterations only process the rows that exceed it.
_COMMON_DRAWS = 3


def hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    bits = values.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(_MIX_FIRST)
    bits = (bits ^ (bits >> 27)) * np.uint64(_MIX_SECOND)
    return bits ^ (bits >> 31)


def uniform(row_id: np.ndarray, seed: int) -> np.ndarray:
    """Derive a uniform value in [0, 1) from each row ID and the seed, so task retries are deterministic."""
    return (
        hash64(row_id.astype(np.uint64) + np.uint64((seed + 1) * _MIX_STEP % 2**64))
        >> 11
    ) / 2.0**53


def poisson(quantile: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Compute Poisson bootstrap counts by inverse CDF. Any part of the mean above 4 is added deterministically."""
    capped_mean = np.minimum(mean, 4)
    counts = np.zeros(np.broadcast(quantile, mean).shape, np.uint8)
    cdf = pmf = np.exp(-capped_mean)
    for count in range(1, _COMMON_DRAWS + 1):
        counts += quantile > cdf
        pmf = pmf * (capped_mean / count)
        cdf = cdf + pmf
    tail_indices, broadcast_arrays = np.flatnonzero(
        quantile > cdf
    ), np.broadcast_arrays(quantile, capped_mean, pmf, cdf)
    quantile, rate, pmf, cdf = (array.flat[tail_indices] for array in broadcast_arrays)
    for count in range(_COMMON_DRAWS + 1, 13):
        if not len(remaining := np.flatnonzero(quantile > cdf)):
            break
        tail_indices, quantile, rate = (
            tail_indices.take(remaining),
            quantile.take(remaining),
            rate.take(remaining),
        )
        counts.flat[tail_indices], pmf = count, pmf.take(remaining) * (rate / count)
        cdf = cdf.take(remaining) + pmf
    return counts + np.rint(mean - capped_mean)


def make_rng(*keys: int) -> np.random.Generator:
    """Create a random generator seeded only by the keys, so task retries are deterministic."""
    return np.random.default_rng([int(key) % 2**64 for key in keys])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class Block:
    """A batch of rows. ``x`` has one column per feature; ``state`` has one per model during an iterative fit."""

    SCHEMA: ClassVar[str] = "row_id bigint, fold int, y double, x array<double>"

    row_id: np.ndarray
    fold: np.ndarray
    y: np.ndarray
    x: np.ndarray
    state: np.ndarray | None = None

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch | pa.Table) -> Block:
        scalar_columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("row_id", "fold", "y")
        )
        return cls(*scalar_columns, lists_to_matrix(batch["x"]))

    def to_arrow(self, **extra_columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        base_columns = {
            "row_id": self.row_id,
            "fold": self.fold.astype(np.int32),
            "y": self.y,
            "x": matrix_to_lists(self.x),
        }
        return pa.record_batch(base_columns | extra_columns)

    def __len__(self) -> int:
        return len(self.y)

    def __add__(self, other: Block) -> Block:
        return Block(*map(np.concatenate, zip(self._arrays(), other._arrays())))

    def _arrays(self) -> list[np.ndarray]:
        return [
            array
            for array in (self.row_id, self.fold, self.y, self.x, self.state)
            if array is not None
        ]

    def take(self, indexer: np.ndarray | slice) -> Block:
        return Block(*(array[indexer] for array in self._arrays()))

    def tiles(self, rows_per_tile: int) -> Iterator[Block]:
        """Split into consecutive tiles, for operations that need far more memory per row than the block does."""
        return (
            self.take(slice(start, start + rows_per_tile))
            for start in range(0, max(len(self), 1), rows_per_tile)
        )

    def in_id_order(self) -> Block:
        return self.take(np.argsort(self.row_id))

    def split_by(self, keys: np.ndarray) -> Iterator[tuple[int, Block]]:
        """Group rows by non-negative key and return ``(key, block)`` pairs in key order."""
        order = keys.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return zip(
            keys[order[starts]].tolist(), map(self.take, np.split(order, starts[1:]))
        )

    def select(self, columns: Sequence[int]) -> Block:
        return replace(self, x=self.x.take(columns, axis=1))

    def rescaled(self, shift: np.ndarray, scale: np.ndarray) -> Block:
        return replace(self, x=(self.x - shift) / scale)

    def refolded(self, starts: Sequence[int]) -> Block:
        return replace(self, fold=np.searchsorted(starts, self.row_id, side="right"))

    def fitted_by(self, folds: Sequence[int]) -> np.ndarray:
        """Return a (fold, row) mask of the training rows for each fold's model."""
        return self.fold != np.asarray(folds)[:, None]

    def predicted_by(self, folds: Sequence[int]) -> np.ndarray:
        """Return the index in ``folds`` of the model that predicts each row."""
        return self.fitted_by(folds).argmin(axis=0)

    def summary(self) -> ColumnSummary:
        return ColumnSummary.of(np.column_stack([self.x, self.y]))

    def moments(self) -> Moments:
        return Moments.of(np.column_stack([self.x, self.y]))

    def per_fold(self, measure: Callable[[Block], T]) -> Iterator[tuple[int, T]]:
        return (
            (int(fold), measure(self.take(self.fold == fold)))
            for fold in np.unique(self.fold)
        )


def iter_blocks(
    batch: pa.RecordBatch | pa.Table,
    transforms: Sequence[Callable[[Block], Block]] = (),
) -> Iterator[Block]:
    """Split Arrow rows into evenly sized blocks based on ``MAX_BLOCK_CELLS`` and apply the transforms."""
    if not batch.num_rows:
        return
    full_block = Block.from_arrow(batch)
    num_blocks = min(full_block.x.size // MAX_BLOCK_CELLS + 1, len(full_block))
    bounds = np.linspace(0, len(full_block), num_blocks + 1).astype(int)
    for start, stop in zip(bounds, bounds[1:]):
        block = full_block.take(slice(start, stop))
        for transform in transforms:
            block = transform(block)
        yield block
