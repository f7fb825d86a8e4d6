"""Trees of bounded size, grown level by level from histograms aggregated over all partitions.

Each pass sums weights and targets per leaf, feature and bin for the trees of all folds at once,
adding one level to each tree. Targets are integers, so the sums are exact in any order.
Unless they are tiny, histograms are shuffled by leaf, and only the best split of each leaf is collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from winnowfit.catalog import Params
from winnowfit.errors import InvalidInput
from winnowfit.operators.blocks import Block
from winnowfit.operators.passes import BlockSource
from winnowfit.operators.rows import Rows
from winnowfit.operators.state import RowState, StateUpdate
from winnowfit.operators.trees.binning import Quantizer
from winnowfit.operators.trees.nodes import TreeLimits, Trees, narrowed
from winnowfit.operators.trees.splits import compute_column_histograms

MAX_LEAVES = 2**12

_MAX_PASS_BYTES = 2**28
_CHECKPOINT_INTERVAL = 10
_ROWS_PER_LEAF = 128
# Every task returns a result on every pass, so beyond _SMALL_TASKS tasks each needs _TASK_ROWS rows.
_SMALL_TASKS, _TASK_ROWS = 16, 2**19
# Histograms are built, sent and searched in chunks of about this many cells, which fit in the CPU cache.
_CELLS_PER_CHUNK = 2**15
# Leaves that average at least this many rows per block are aggregated one at a time.
LARGE_LEAF_ROWS = 2**13

# Maps a block and the current predictions to the weight and the weighted target to fit, per tree and row.
Summands = Callable[[Block, np.ndarray], tuple[np.ndarray, np.ndarray]]


def bounded_limits(params: Params) -> TreeLimits:
    """Return the tree limits for ``params``, validating that the tree is small enough to send to every task."""
    limits = TreeLimits.of(params)
    if limits.leaves > MAX_LEAVES:
        raise InvalidInput(
            f"max_depth or max_leaf_nodes must keep tuned and boosted trees to {MAX_LEAVES} leaves"
        )
    return limits


def create_quantized_state(
    quantized: Rows, limits: TreeLimits, start: StateUpdate
) -> RowState:
    """Store quantized rows at one byte per value, in partitions that are larger than their histograms."""
    task_rows = min(math.ceil(quantized.count / _SMALL_TASKS), _TASK_ROWS)
    return RowState(
        quantized,
        start,
        _CHECKPOINT_INTERVAL,
        min_rows=max(_ROWS_PER_LEAF * limits.leaves, 2**12, task_rows),
    )


@dataclass(frozen=True)
class _Histograms:
    """Weights and target sums per leaf and bin."""

    weights: np.ndarray
    sums: np.ndarray

    def __add__(self, other: _Histograms) -> _Histograms:
        return _Histograms(
            np.add(self.weights, other.weights, dtype=float),
            np.add(self.sums, other.sums, dtype=float),
        )

    def __getstate__(self) -> dict[str, np.ndarray]:
        """Serialize each array in the smallest integer type that holds its values."""
        return {name: narrowed(array) for name, array in vars(self).items()}


class HistogramGrower:
    """Grows squared-error trees on quantized rows.

    A node's value is ``target_sum / (weight + leaf_penalty)``.
    """

    def __init__(
        self, quantizer: Quantizer, limits: TreeLimits, leaf_penalty: float = 0.0
    ):
        self._limits, self._penalty = limits, leaf_penalty
        self._first_bin = np.cumsum(quantizer.bins) - quantizer.bins
        self._bins = int(quantizer.bins.sum())
        self._is_bin = np.arange(quantizer.bins.max()) < quantizer.bins[:, None]

    def grow(self, rows: BlockSource, count: int, summands: Summands) -> Trees:
        """Grow ``count`` trees to their limits, best split first.

        Each pass finds the best splits of the new leaves. Under a leaf limit, only the children of the
        best splits so far count as leaves, and growth ends once all of those have been evaluated.
        """
        return rows.iterate(partial(self._grown, count, summands))

    def _grown(self, count: int, summands: Summands, rows: BlockSource) -> Trees:
        trees = Trees.unsplit(*np.zeros((2, count)))
        evaluated = np.empty(0, int)
        leaves = trees.roots
        while len(leaves):
            first_new = len(trees)
            trees, totals = self.split_leaves(rows, trees, leaves, summands)
            updated = np.append(leaves, np.arange(first_new, len(trees)))
            parents = leaves[trees.is_split[leaves]]
            explained = self._explained(*totals)
            evaluated = np.append(evaluated, leaves)
            trees.rows[updated] = totals[0, updated]
            trees.value[updated] = totals[1, updated] / np.maximum(
                totals[0, updated] + self._penalty, 1
            )
            trees.gain[parents] = (
                explained[first_new::2]
                + explained[first_new + 1 :: 2]
                - explained[parents]
            )
            left_children = trees.left[trees.kept_splits(self._limits)]
            leaves = np.setdiff1d([left_children, left_children + 1], evaluated)
            leaves = leaves[
                self._limits.allow_split(trees.rows[leaves], trees.depth[leaves])
            ]
        return trees.pruned(self._limits)

    def split_leaves(
        self, rows: BlockSource, trees: Trees, leaves: np.ndarray, summands: Summands
    ) -> tuple[Trees, np.ndarray]:
        """Split the given leaves wherever the gain is positive.

        Return the updated trees, and the weights and target sums of these leaves and their new children.
        This takes one pass, or several if the histograms are very large.
        """

        def build_histograms(
            batch: np.ndarray, block: Block
        ) -> Iterator[tuple[int, _Histograms]]:
            return enumerate(self._histograms(trees, batch, summands, block))

        splits, step = [], max(_MAX_PASS_BYTES // (16 * self._bins), 1)
        for batch in (
            leaves[first : first + step] for first in range(0, len(leaves), step)
        ):
            splits += rows.totals(
                partial(build_histograms, batch),
                16 * self._bins * len(batch),
                self._best_splits,
            ).values()
        last_bin, left, parent, has_gain = (
            np.concatenate(chunks, axis=-1) for chunks in zip(*splits)
        )
        feature = np.searchsorted(self._first_bin, last_bin[has_gain], side="right") - 1
        grown = trees.split(
            leaves[has_gain], feature, last_bin[has_gain] - self._first_bin[feature]
        )
        totals = np.zeros((2, len(grown)))
        totals[:, leaves] = parent
        totals[:, len(trees) :: 2], totals[:, len(trees) + 1 :: 2] = (
            left[:, has_gain],
            (parent - left)[:, has_gain],
        )
        return grown, totals

    def _histograms(
        self, trees: Trees, leaves: np.ndarray, summands: Summands, block: Block
    ) -> Iterator[_Histograms]:
        """Compute one block's histograms for the given leaves, in chunks of consecutive leaves."""
        leaf = trees.leaves(block.x)
        leaf_positions = np.full(len(trees), -1)
        leaf_positions[leaves] = np.arange(len(leaves))
        per_tree = np.broadcast_arrays(
            narrowed(leaf_positions).take(leaf),
            *summands(block, trees.value.take(leaf)),
        )
        bounds = [
            *range(0, len(leaves), max(_CELLS_PER_CHUNK // self._bins, 1)),
            len(leaves),
        ]
        if leaf.size >= LARGE_LEAF_ROWS * len(leaves):
            return self._of_large_leaves(block, bounds, trees.tree[leaves], *per_tree)
        return self._of_small_leaves(block, bounds, *map(np.ravel, per_tree))

    def _of_large_leaves(
        self, block: Block, bounds: list[int], tree: np.ndarray, *per_tree: np.ndarray
    ) -> Iterator[_Histograms]:
        def build_leaf_histogram(leaf_idx: int) -> np.ndarray:
            leaf_positions, weight, summand = (
                array[tree[leaf_idx]] for array in per_tree
            )
            row_idx = np.flatnonzero((leaf_positions == leaf_idx) & (weight > 0))
            packed = np.empty(len(row_idx), complex)
            packed.real, packed.imag = summand.take(row_idx), weight.take(row_idx)
            return compute_column_histograms(
                block.x.take(row_idx, axis=0), packed, self._is_bin.shape[1]
            )[self._is_bin]

        for first, stop in pairwise(bounds):
            totals = np.stack(list(map(build_leaf_histogram, range(first, stop))))
            yield _Histograms(totals.imag, totals.real)

    def _of_small_leaves(
        self,
        block: Block,
        bounds: list[int],
        place: np.ndarray,
        weight: np.ndarray,
        summand: np.ndarray,
    ) -> Iterator[_Histograms]:
        active = np.flatnonzero((place >= 0) & (weight > 0))
        place = place[active]
        order = place.argsort(kind="stable")
        active = active[order]
        place = place[order].astype(int)
        # Pack weights into the imaginary part so that one scatter-add sums both targets and weights.
        row_idx = active % len(block)
        packed = summand[active] + 1j * weight[active]
        width = block.x.shape[1]

        step = max(_CELLS_PER_CHUNK // 2 // width, 1)
        global_bins = block.x + self._first_bin.astype(np.int32)
        for (first, stop), (begin, end) in zip(
            pairwise(bounds), pairwise(place.searchsorted(bounds))
        ):
            totals = np.zeros((stop - first, self._bins), dtype=complex)
            for chunk in (
                slice(start, min(start + step, end))
                for start in range(begin, end, step)
            ):
                flat_idx = global_bins.take(row_idx[chunk], axis=0).astype(np.intp)
                leaf_idx = place[chunk]
                if leaf_idx[0] != leaf_idx[-1]:
                    flat_idx += ((leaf_idx - leaf_idx[0]) * self._bins)[:, None]
                np.add.at(
                    totals[leaf_idx[0] - first :].reshape(-1),
                    flat_idx.ravel(),
                    packed[chunk].repeat(width),
                )
            yield _Histograms(totals.imag, totals.real)

    def _best_splits(self, histograms: _Histograms) -> tuple[np.ndarray, ...]:
        """Return each leaf's best split: last left bin, left totals, leaf totals and whether the gain is positive."""
        left = np.array([histograms.weights, histograms.sums], dtype=float)
        parent = left[:, :, self._first_bin[-1] :].sum(axis=2, keepdims=True)
        # Each feature's bins add up to the leaf totals, so subtracting those resets the cumulative sum.
        left[:, :, self._first_bin[1:]] -= parent
        left.cumsum(axis=2, out=left)
        right = parent - left
        score = self._explained(*left)
        score += self._explained(*right)
        score *= np.minimum(left[0], right[0]) >= self._limits.min_leaf
        leaf = np.arange(len(score))
        best = score.argmax(axis=1)
        parent = parent[:, :, 0]
        return (
            best,
            left[:, leaf, best],
            parent,
            score[leaf, best] > self._explained(*parent) * (1 + 1e-12),
        )

    def _explained(self, weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in squared error from fitting a separate leaf value to these rows."""
        explained = sums * sums
        explained /= (
            weights + self._penalty if self._penalty else np.maximum(weights, 1)
        )
        return explained
