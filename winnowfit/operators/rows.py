"""Training data abstractions and aggregations shared by selectors and regressors.

A sample table is projected once to ``row_id, fold, y, x`` with the features in one array. Estimators
then scan it in Arrow blocks and merge partial aggregates whose size is independent of the row
count. A single pass covers the models of all folds.
"""

from __future__ import annotations

import math
import pickle
import threading
from abc import abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StringType

from winnowfit.catalog import DEFAULT_FOLDS, DEFAULT_SEED
from winnowfit.errors import require_training_rows
from winnowfit.functions.numeric import (
    as_double,
    complete_rows,
    decimal_sql,
    double_array,
    quoted,
)
from winnowfit.operators.blocks import Block, iter_blocks
from winnowfit.operators.folds import (
    find_fold_boundaries,
    hashed_fold,
    validate_fold_count,
)
from winnowfit.operators.moments import Moments, ColumnSummary
from winnowfit.operators.partials import add, aggregate_by_key, run_as_tasks, unchanged
from winnowfit.operators.passes import (
    BlockSource,
    MaterializedBlocks,
    PartialAggregator,
    SparkBlocks,
    BlockTransform,
)
from winnowfit.session import cached, run_concurrently, ship_package
from winnowfit.sources.frames import get_row_counts, scan_partitions
from winnowfit.sources.samples import Dataset

T = TypeVar("T")
R = TypeVar("R")

# If the cross-products of all folds exceed this size, linear methods process a subset of columns at a time.
MAX_MOMENT_BYTES = 2**28

_MAX_PARTITION_CELLS = 2**24
_GROUP_TASKS = 16
_JOINED_ROWS = 2**17
# Above this many cells per core, rescanning the compressed files is cheaper than caching doubles.
_MAX_CACHED_CELLS_PER_CORE = 2**28
# A compressed file split can expand 20x when decoded to doubles. Skip caching if any split exceeds this limit.
CACHED_PARTITION_CELLS = _MAX_PARTITION_CELLS


@dataclass(frozen=True, eq=False)
class Rows(BlockSource):
    """Complete training rows with ``width`` features and fold indices below ``folds``."""

    width: int
    folds: int
    _known: dict = field(default_factory=dict, init=False, repr=False)
    _lock: threading.RLock = field(
        default_factory=threading.RLock, init=False, repr=False
    )

    @property
    @abstractmethod
    def count(self) -> int:
        """The number of rows."""

    @abstractmethod
    def viewed(self, transform: BlockTransform, **overrides: int) -> Self:
        """Return a view that lazily applies ``transform`` to each block, possibly changing width or folds."""

    @abstractmethod
    def as_blocks(self, min_rows: int) -> MaterializedBlocks:
        """Return the rows as blocks for repeated passes, coalescing partitions smaller than ``min_rows``."""

    @abstractmethod
    def regrouped(
        self, group_fn: Callable[[Block], np.ndarray], groups: int
    ) -> MaterializedBlocks:
        """Return one block per group index, sorted by row id. Each group must fit in a single task."""

    @abstractmethod
    def fit_each(self, fit: Callable[[T], R], specs: Sequence[T]) -> list[R]:
        """Run independent iterative fits concurrently."""

    @abstractmethod
    def solve_each(self, solve: Callable[[T], R], problems: Sequence[T]) -> list[R]:
        """Solve independent problems in parallel, using only aggregates."""

    @abstractmethod
    def _fold_starts(self, folds: int) -> Sequence[int]:
        """Return the row ids at which contiguous folds begin."""

    def once(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Memoize ``compute`` under ``key``. Concurrent estimators wait for the result instead of rescanning."""
        with self._lock:
            if key not in self._known:
                self._known[key] = compute()
            return self._known[key]

    def selected_from(self) -> tuple[Rows, Sequence[int]]:
        """Return the parent rows of this feature subset and the features' column indices in the parent."""
        return self._known.get("selected from", (self, range(self.width)))

    @property
    def moment_capacity(self) -> int:
        """The maximum number of features whose moments can be aggregated for all folds in one pass."""
        return math.isqrt(MAX_MOMENT_BYTES // (8 * self.folds))

    @property
    def moments_fit(self) -> bool:
        return self.width <= self.moment_capacity

    def measured(self) -> Self:
        """Precompute the row count, column statistics and (size permitting) moments in one pass. Return ``self``."""
        if self.moments_fit:
            self.fold_moments()
        self.fold_summaries()
        return self

    def fold_moments(self) -> dict[int, Moments]:
        """Compute per-fold moments in one pass. They are sufficient statistics for every linear fit on these rows."""
        aggregator = partial(Block.per_fold, measure=Block.moments)
        size = self.folds * Moments.size(self.width)
        return self.once("moments", lambda: self.totals(aggregator, size))

    def fold_summaries(self) -> dict[int, ColumnSummary]:
        """Return per-fold column statistics, reusing cached moments when available to avoid another pass."""
        if "moments" in self._known:
            return {
                fold: moments.summary
                for fold, moments in self._known["moments"].items()
            }
        aggregator = partial(Block.per_fold, measure=Block.summary)
        size = self.folds * ColumnSummary.size(self.width)
        return self.once("summaries", lambda: self.totals(aggregator, size))

    def summary(self) -> ColumnSummary:
        return reduce(add, self.fold_summaries().values())

    def standardizer(self) -> BlockTransform:
        """Return a transform that standardizes any block using the statistics of these rows."""
        summary = self.summary()
        return partial(
            Block.rescaled, shift=summary.mean[:-1], scale=summary.scale[:-1]
        )

    def standardized(self) -> Self:
        """Scale features to mean 0 and population standard deviation 1. Constant features become 0."""
        summary = self.summary()
        rows = self.viewed(self.standardizer())
        shift = np.append(summary.mean[:-1], 0)
        scale = np.append(summary.scale[:-1], 1)
        for key in self._known.keys() & {"moments", "summaries"}:
            rows._known[key] = {
                fold: stats.rescaled(shift, scale)
                for fold, stats in self._known[key].items()
            }
        return rows

    def select(self, columns: Sequence[int]) -> Self:
        """Project the rows onto the given feature columns."""
        rows = self.viewed(partial(Block.select, columns=columns), width=len(columns))
        rows._known["summaries"] = {
            fold: stats.take([*columns, -1])
            for fold, stats in self.fold_summaries().items()
        }
        rows._known["selected from"] = self, columns
        return rows

    def in_contiguous_folds(self, folds: int) -> Self:
        """Reassign the rows to equal-sized contiguous folds in ``row_id`` order, for hyperparameter tuning."""
        validate_fold_count(folds)

        def reassign_folds() -> Self:
            return self.viewed(
                partial(Block.refolded, starts=self._fold_starts(folds)), folds=folds
            )

        return self.once(("contiguous", folds), reassign_folds)


@dataclass(frozen=True, eq=False)
class SparkRows(Rows):
    """Distributed rows backed by a DataFrame with columns ``row_id, fold, y, x``."""

    frame: DataFrame
    partitions: int
    views: tuple[BlockTransform, ...] = ()
    known_count: int | None = None
    # Untransformed blocks of ``frame``. When set, aggregations read these instead of the DataFrame.
    source: BlockSource | None = None

    @property
    def count(self) -> int:
        if self.known_count is not None:
            return self.known_count
        if self.source is not None or self._known.keys() & {"moments", "summaries"}:
            return sum(stats.count for stats in self.fold_summaries().values())
        return self.once("count", self.frame.count)

    def totals(
        self,
        agg_fn: PartialAggregator[T],
        size: int,
        finalize: Callable[[T], R] = unchanged,
    ) -> dict[int, R]:
        transforms = self.views
        if self.source is not None:
            return reduce(
                lambda blocks, fn: blocks.viewed(fn), transforms, self.source
            ).totals(agg_fn, size, finalize)

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, T]]:
            return (
                pair
                for batch in batches
                for block in iter_blocks(batch, transforms)
                for pair in agg_fn(block)
            )

        return aggregate_by_key(
            self.frame, self.partitions, compute_partials, size, finalize
        )

    def flat_map(
        self, map_fn: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each block and return the resulting record batches as a DataFrame."""
        transforms = self.views

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_blocks(batch, transforms):
                    yield from map_fn(block)

        ship_package(self.frame.sparkSession)
        return self.frame.mapInArrow(map_partition, schema)

    def table(self) -> DataFrame:
        """Return the rows as a DataFrame with all transforms applied."""
        return (
            self.flat_map(lambda block: [block.to_arrow()], Block.SCHEMA)
            if self.views
            else self.frame
        )

    def dealt(self, partitions: int) -> SparkRows:
        """Hash-partition the rows evenly and sort them pseudorandomly. Both depend only on ``row_id``."""
        shuffled_df = self.frame.repartition(partitions, "row_id").sortWithinPartitions(
            xxhash64("row_id")
        )
        return replace(self, frame=shuffled_df, partitions=partitions, source=None)

    @contextmanager
    def compressed(self) -> Iterator[SparkRows]:
        """Yield the rows with their blocks cached in compressed form until the context exits."""

        def compress_block(block: Block) -> list[pa.RecordBatch]:
            payload = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
            return [
                pa.record_batch(
                    {
                        "block": [pa.compress(payload, "zstd", asbytes=True)],
                        "size": [len(payload)],
                    }
                )
            ]

        compressed_df = replace(self, views=()).flat_map(
            compress_block, "block binary, size long"
        )
        with SparkBlocks(
            self.frame.sparkSession, compressed_df.rdd.map(tuple)
        ).held() as cached_blocks:
            yield replace(
                self,
                source=cached_blocks.viewed(
                    lambda entry: pickle.loads(pa.decompress(*entry, "zstd"))
                ),
            )

    def as_blocks(self, min_rows: int) -> SparkBlocks:
        """Coalesce to the fewest partitions that keep the cores busy while each still fits in a task."""
        parallelism = min(
            self.frame.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self.count / min_rows),
        )
        partitions = max(
            parallelism, math.ceil(self.count * self.width / _MAX_PARTITION_CELLS)
        )
        serialized_df = self.flat_map(
            lambda block: [SparkBlocks.packed(block)], SparkBlocks.SCHEMA
        )
        return SparkBlocks.unpack(serialized_df.coalesce(partitions)).joined(
            min(min_rows, _JOINED_ROWS)
        )

    def regrouped(
        self, group_fn: Callable[[Block], np.ndarray], groups: int
    ) -> SparkBlocks:
        def serialize(group: pa.Table) -> pa.Table:
            return pa.table(SparkBlocks.packed(Block.from_arrow(group).in_id_order()))

        partitions = int(
            min(
                groups,
                max(
                    _GROUP_TASKS,
                    math.ceil(self.count * self.width / _MAX_PARTITION_CELLS),
                ),
            )
        )
        df = self.flat_map(
            lambda block: [block.to_arrow(group=group_fn(block))],
            Block.SCHEMA + ", group long",
        )
        task_df = df.withColumn(
            "task", (col("group") % partitions).cast("int")
        ).repartitionById(partitions, "task")
        return SparkBlocks.unpack(
            task_df.groupBy("task", "group").applyInArrow(serialize, SparkBlocks.SCHEMA)
        )

    def followed_by(self, other: SparkRows) -> SparkRows:
        """Return the union with ``other``, using this instance's transforms for both inputs."""
        union_df = self.frame.unionByName(other.frame)
        return replace(
            self,
            frame=union_df,
            partitions=self.partitions + other.partitions,
            known_count=None,
            source=None,
        )

    def viewed(self, transform: BlockTransform, **overrides: int) -> SparkRows:
        return replace(
            self, views=(*self.views, transform), known_count=self.count, **overrides
        )

    def fit_each(self, fit: Callable[[T], R], specs: Sequence[T]) -> list[R]:
        return run_concurrently(self.frame.sparkSession, fit, specs)

    def solve_each(self, solve: Callable[[T], R], problems: Sequence[T]) -> list[R]:
        return run_as_tasks(self.frame.sparkSession, solve, problems)

    def _fold_starts(self, folds: int) -> Sequence[int]:
        return find_fold_boundaries(self.frame, col("row_id"), folds)


def assemble_complete_vectors(
    frame: DataFrame, features: Sequence[str], target: str, fold: Column | int = 0
) -> DataFrame:
    """Return ``row_id, fold, y, x`` for rows whose features and target are all finite. String targets are parsed."""
    if isinstance(frame.schema[target].dataType, StringType):
        frame = frame.withColumn(target, expr(decimal_sql(quoted(target))))
    return _assemble_vectors(
        complete_rows(frame, [*features, target]), features, as_double(target), fold
    )


def _assemble_vectors(
    frame: DataFrame, features: Sequence[str], y: Column, fold: Column | int
) -> DataFrame:
    return frame.select(
        col("row_id").cast("long"),
        lit(fold).cast("int").alias("fold"),
        y.alias("y"),
        double_array(features).alias("x"),
    )


def scan_rows(
    frame: DataFrame,
    features: Sequence[str],
    target: str,
    fold: Column | int = 0,
    folds: int = 1,
) -> SparkRows:
    """Return the complete rows of a sample table, uncached. Every pass rescans the source."""
    return SparkRows(
        len(features),
        folds,
        assemble_complete_vectors(frame, features, target, fold),
        scan_partitions(frame),
    )


def scan_unfiltered(
    frame: DataFrame, columns: Sequence[str], fold: Column | int = 0, folds: int = 1
) -> SparkRows:
    """Return all rows with nulls as NaN and a placeholder target, for problems that apply their own row filters."""
    return SparkRows(
        len(columns),
        folds,
        _assemble_vectors(frame, columns, lit(0.0), fold),
        scan_partitions(frame),
    )


def _choose_num_partitions(count: int, width: int) -> int:
    """Return a power of two that scales with ``sqrt(count)``, or more if a partition would not fit in a task.

    The result is independent of cluster size, so models are reproducible across clusters.
    """
    base_partitions = 1 << max(math.isqrt(count // 128).bit_length() - 1, 0)
    return max(base_partitions, math.ceil(count * width / _MAX_PARTITION_CELLS))


@contextmanager
def open_rows(
    dataset: Dataset,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    shuffled: bool = False,
    moments_first: bool = False,
    compressed: bool = False,
) -> Iterator[SparkRows]:
    """Yield the complete training rows with hash-assigned folds, releasing any cached data on exit.

    ``shuffled`` hash-partitions the rows by id. This single shuffle gives iterative estimators
    balanced partitions whose contents are independent of the input's storage layout; linear
    estimators do not need it. ``moments_first`` also aggregates the moments during the first scan.
    Use ``compressed`` for repeated passes over a table whose splits may be too large to cache as doubles.
    """
    (count, max_split_rows), width = get_row_counts(dataset.train), len(
        dataset.features
    )
    rows = scan_rows(
        dataset.train, dataset.features, dataset.target, hashed_fold(folds, seed), folds
    )
    if shuffled:
        rows = rows.dealt(_choose_num_partitions(count, width))
    cores = dataset.spark.sparkContext.defaultParallelism
    can_cache = (
        count * width <= _MAX_CACHED_CELLS_PER_CORE * cores
        and max_split_rows * width <= CACHED_PARTITION_CELLS
    )
    with ExitStack() as stack:
        if compressed:
            rows = stack.enter_context(rows.compressed())
        elif shuffled or can_cache:
            stack.enter_context(cached(rows.frame))
        if moments_first:
            rows.measured()
        elif shuffled:
            rows.fold_summaries()
        require_training_rows(rows.count, folds)
        yield rows
