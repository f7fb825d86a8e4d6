"""Task-local ``Rows`` implementation for jobs that fit many small models, one per shuffle group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np

from winnowfit.errors import SizeLimitError
from winnowfit.operators.blocks import Block
from winnowfit.operators.folds import compute_fold_offsets
from winnowfit.operators.partials import unchanged
from winnowfit.operators.passes import PartialAggregator, TaskBlocks, BlockTransform
from winnowfit.operators.rows import Rows

T = TypeVar("T")
R = TypeVar("R")

MAX_GROUP_CELLS = 2**19


@dataclass(frozen=True, eq=False)
class GroupRows(Rows):
    """The rows of one size-checked group, held in a single task's memory after the shuffle."""

    block: Block

    @classmethod
    def of(cls, block: Block, num_folds: int = 1) -> GroupRows:
        if block.x.size > MAX_GROUP_CELLS:
            raise SizeLimitError(
                f"a group of {block.x.size} cells has to be fitted on distributed rows"
            )
        return cls(block.x.shape[1], num_folds, block)

    @property
    def count(self) -> int:
        return len(self.block)

    def totals(
        self,
        aggregator: PartialAggregator[T],
        size: int,
        finish: Callable[[T], R] = unchanged,
    ) -> dict[int, R]:
        return self.as_blocks().totals(aggregator, size, finish)

    def as_blocks(self, min_rows: int = 1) -> TaskBlocks:
        return TaskBlocks([self.block])

    def regrouped(
        self, key_fn: Callable[[Block], np.ndarray], num_groups: int
    ) -> TaskBlocks:
        return TaskBlocks(
            [
                group.in_id_order()
                for _, group in self.block.split_by(key_fn(self.block))
            ]
        )

    def viewed(self, transform: BlockTransform, **changes: int) -> GroupRows:
        return replace(self, block=transform(self.block), **changes)

    def fit_each(self, fit: Callable[[T], R], specs: Sequence[T]) -> list[R]:
        return list(map(fit, specs))

    def solve_each(self, solve: Callable[[T], R], problems: Sequence[T]) -> list[R]:
        return list(map(solve, problems))

    def _fold_starts(self, num_folds: int) -> Sequence[int]:
        return np.sort(self.block.row_id)[compute_fold_offsets(self.count, num_folds)]
