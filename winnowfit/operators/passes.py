"""Block-wise aggregation, and materialized blocks for iterative algorithms."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self, TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from winnowfit.operators.blocks import Block
from winnowfit.operators.partials import aggregate_rdd_by_key, sum_by_key, unchanged
from winnowfit.session import get_shared_dir
from winnowfit.sources.storage import Location

T = TypeVar("T")
R = TypeVar("R")
BlockTransform = Callable[[Block], Block]
PartialAggregator = Callable[[Block], Iterable[tuple[int, T]]]


class BlockSource(ABC):
    """A dataset that can be scanned block by block."""

    @abstractmethod
    def totals(
        self,
        aggregate_block: PartialAggregator[T],
        max_bytes: int,
        finalize: Callable[[T], R] = unchanged,
    ) -> dict[int, R]:
        """Sum partial aggregates by key in one pass. ``max_bytes`` bounds their combined size across all keys."""

    @abstractmethod
    def viewed(self, transform: BlockTransform) -> Self:
        """Return a source that applies ``transform`` to each block as it is read."""

    def total(
        self,
        aggregate_block: Callable[[Block], T],
        max_bytes: int,
        finalize: Callable[[T], R] = unchanged,
    ) -> R:
        """Sum the results of ``aggregate_block`` over all blocks in one pass."""
        return self.totals(
            lambda block: [(0, aggregate_block(block))], max_bytes, finalize
        )[0]

    def iterate(self, run_passes: Callable[[BlockSource], T]) -> T:
        """Run a short sequence of passes, each depending on the aggregates of the previous one."""
        return run_passes(self)


class MaterializedBlocks(BlockSource):
    """A block source in which each block contains the same rows on every pass."""

    @property
    def tasks(self) -> int:
        """Number of partial aggregates that a pass produces per key."""
        return 1

    def hold(self, checkpoint: bool = False) -> None:
        """Persist the blocks, optionally checkpointing them so that they survive executor loss."""

    def release(self) -> None:
        """Unpersist the blocks."""

    def discard(self) -> None:
        """Delete the shuffle and checkpoint files. The blocks must not be read afterwards."""

    @contextmanager
    def held(self) -> Iterator[Self]:
        self.hold()
        try:
            yield self
        finally:
            self.release()
            self.discard()


@dataclass(frozen=True)
class SparkBlocks(MaterializedBlocks):
    """Blocks backed by an RDD.

    Fitting an ensemble takes hundreds of short passes that Catalyst cannot optimise. Using an RDD
    avoids query planning and row-to-array conversion on every pass.
    """

    SCHEMA = "block binary"

    spark: SparkSession
    blocks: RDD[Block]

    @staticmethod
    def packed(block: Block) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]}
        )

    @classmethod
    def unpack(cls, serialized_df: DataFrame) -> SparkBlocks:
        return cls(
            serialized_df.sparkSession,
            serialized_df.rdd.map(lambda row: pickle.loads(row.block)),
        )

    @property
    def tasks(self) -> int:
        return self.blocks.getNumPartitions()

    def totals(
        self,
        aggregate_block: PartialAggregator[T],
        max_bytes: int,
        finalize: Callable[[T], R] = unchanged,
    ) -> dict[int, R]:
        return aggregate_rdd_by_key(
            self.spark, self.blocks, aggregate_block, max_bytes, finalize
        )

    def viewed(self, transform: BlockTransform) -> SparkBlocks:
        return replace(self, blocks=self.blocks.map(transform))

    def iterate(self, run_passes: Callable[[BlockSource], T]) -> T:
        """Run dependent passes. A single partition needs no cross-task merge, so its passes run in one job."""
        if self.blocks.getNumPartitions() > 1:
            return run_passes(self)
        return self.blocks.mapPartitions(
            lambda partition: [run_passes(TaskBlocks(list(partition)))]
        ).collect()[0]

    def joined(self, min_rows: int) -> SparkBlocks:
        """Merge adjacent blocks within each partition until they reach ``min_rows`` rows."""

        def merge_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
            merged = None
            for block in blocks:
                merged = block if merged is None else merged + block
                if len(merged) >= min_rows:
                    yield merged
                    merged = None
            if merged is not None:
                yield merged

        return replace(self, blocks=self.blocks.mapPartitions(merge_blocks))

    def hold(self, checkpoint: bool = False) -> None:
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if checkpoint:
            get_shared_dir(self.spark)
            self.blocks.checkpoint()
            self.blocks.count()

    def release(self) -> None:
        self.blocks.unpersist()

    def discard(self) -> None:
        self.blocks.cleanShuffleDependencies()
        if checkpoint_path := self.blocks.getCheckpointFile():
            Location(self.spark, checkpoint_path).remove()


@dataclass(frozen=True)
class TaskBlocks(MaterializedBlocks):
    """Task-local blocks of a single partition or small group."""

    blocks: Sequence[Block]

    def totals(
        self,
        aggregate_block: PartialAggregator[T],
        max_bytes: int,
        finalize: Callable[[T], R] = unchanged,
    ) -> dict[int, R]:
        totals_by_key = sum_by_key(
            pair for block in self.blocks for pair in aggregate_block(block)
        )
        return {key: finalize(total) for key, total in totals_by_key.items()}

    def viewed(self, transform: BlockTransform) -> TaskBlocks:
        return TaskBlocks(list(map(transform, self.blocks)))
