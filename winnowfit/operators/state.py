"""Per-row state maintained across the passes of an iterative fit, such as residuals, weights or dual variables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from operator import attrgetter
from typing import Any, TypeVar

import numpy as np

from winnowfit.operators.blocks import Block
from winnowfit.operators.passes import BlockTransform
from winnowfit.operators.rows import Rows

T = TypeVar("T")

# Minimum row count at which caching the result of a step is cheaper than recomputing it.
KEPT_ROWS = 2**16

# Returns a block's new state. Must be deterministic, because it may be recomputed.
StateUpdate = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class _BlockWithStats(Block):
    """A block with the statistics computed by its latest update step."""

    measure: Any = None


class RowState:
    """Cached blocks with a ``state``, plus the update steps applied since they were materialized.

    Steps are lazy and trigger no job of their own. On large datasets the next pass caches the result so
    that each step runs once; on small ones, passes recompute the latest steps. Blocks are checkpointed every
    ``save_every`` steps, which limits recomputation, truncates the lineage and allows recovery from executor
    loss. Only the latest checkpoint is retained, and it is deleted when the fit ends.
    """

    def __init__(
        self, rows: Rows, start: StateUpdate, save_every: int = 1, min_rows: int = 1
    ):
        """Initialize the state with ``start``, coalescing partitions with fewer than ``min_rows`` rows."""
        self._save_every = save_every
        self._steps = 0
        self._keeps_each = rows.count >= KEPT_ROWS
        self.rows = self.saved = rows.viewed(partial(_apply_update, start)).as_blocks(
            min_rows
        )
        self.saved.hold()
        self._held = [self.saved]

    def __enter__(self) -> RowState:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)
        self.saved.discard()

    def update(self, step: StateUpdate) -> None:
        self._advance(partial(_apply_update, step))

    def update_and_total(
        self, step: Callable[[Block], tuple[np.ndarray, T]], size: int
    ) -> T:
        """Apply a step that returns each block's new state and statistics, and return the summed statistics."""
        self._advance(partial(_apply_update_with_stats, step))
        total = self.rows.total(attrgetter("measure"), size)
        self._release(keep=1)
        return total

    def _advance(self, transform: BlockTransform) -> None:
        self.rows = self.rows.viewed(transform)
        self._steps += 1
        should_checkpoint = self._steps % self._save_every == 0
        if should_checkpoint or self._keeps_each:
            self._release(keep=1)
            self._held.append(self.rows)
            self.rows.hold(should_checkpoint)
        if should_checkpoint:
            self._release(keep=1)
            self.saved.discard()
            self.saved = self.rows

    def _release(self, keep: int) -> None:
        while len(self._held) > keep:
            self._held.pop(0).release()


def _apply_update(step: StateUpdate, block: Block) -> Block:
    return replace(block, state=step(block))


def _apply_update_with_stats(
    step: Callable[[Block], tuple[np.ndarray, Any]], block: Block
) -> _BlockWithStats:
    return _BlockWithStats(block.row_id, block.fold, block.y, block.x, *step(block))
