"""Tree aggregation of matrix-valued results, such as cross-products and histograms.

Spark SQL has no such aggregate, and pandas aggregates have no map-side combine. Here each task
reduces its partition to one partial result per key. Shuffle stages merge these until the output is
small enough to collect. The merge order is fixed, so floating-point totals are reproducible.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import BinaryType, LongType, StructType

from winnowfit.errors import SizeLimitError
from winnowfit.session import ship_package

T = TypeVar("T")
R = TypeVar("R")

# Byte limits on the data one task holds or receives, and on partial results collected to the driver.
MAX_SHARED_BYTES = 2**29
COLLECTED_BYTES = 2**26
# Stricter collect limit for partial results that will be finalized into smaller ones.
MAX_UNFINALIZED_BYTES = 2**19
# Bounds on the number of partial results one task merges per key. The fan-in depends on their size.
MIN_FAN_IN, MAX_FAN_IN = 32, 512
# A scan has one partial result per input split and runs once, so it can afford a deeper merge tree.
_MIN_SCAN_FAN_IN = 8

_MERGE_TASK_BYTES = 2**23
_MAX_MERGE_TASK_BYTES = 2**27
_PARTIALS_SCHEMA = (
    StructType()
    .add("key", LongType())
    .add("source", LongType())
    .add("payload", BinaryType())
)


def validate_shared_size(size: int, description: str) -> None:
    if size > MAX_SHARED_BYTES:
        raise SizeLimitError(
            f"{description} would take {size >> 20} MiB, over the limit of {MAX_SHARED_BYTES >> 20} MiB; "
            "use fewer folds or models at a time, or screen the features with kbest_f first"
        )


def add(left: Any, right: Any) -> Any:
    """Merge two partial results, adding tuples element-wise."""
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right


def unchanged(total: T) -> T:
    return total


def sum_by_key(partials: Iterable[tuple[int, T]]) -> dict[int, T]:
    totals: dict[int, T] = {}
    for key, value in partials:
        totals[key] = add(totals[key], value) if key in totals else value
    return dict(sorted(totals.items()))


def aggregate_by_key(
    frame: DataFrame,
    partitions: int,
    partials_of: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, T]]],
    size: int,
    finish: Callable[[T], R] = unchanged,
) -> dict[int, R]:
    """Sum partial results by key across all partitions of ``frame`` and apply ``finish`` to each total.

    ``size`` is an upper bound in bytes on one result for every key, regardless of the row count.
    ``finish`` runs wherever the final merge happens, so large totals can stay on the executors.
    """
    validate_shared_size(size, "an aggregate")
    ship_package(frame.sparkSession)
    finalize = finish if partitions == 1 else unchanged

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, total in sum_by_key(partials_of(batches)).items():
            yield _row(key, TaskContext.get().partitionId(), finalize(total))

    results = (frame.coalesce(1) if partitions == 1 else frame).mapInArrow(
        combine_partition, _PARTIALS_SCHEMA
    )
    return _merge_partials(results, partitions, size, finish)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from garbage collection, once per Python worker.

    Spark runs a full GC after every task, and traversing the modules takes longer than a short pass.
    """
    gc.collect()
    gc.freeze()


def aggregate_rdd_by_key(
    spark: SparkSession,
    items: RDD,
    partials_of: Callable[[Any], Iterable[tuple[int, T]]],
    size: int,
    finish: Callable[[T], R] = unchanged,
) -> dict[int, R]:
    """Aggregate the elements of an RDD by key. See ``aggregate_by_key``."""
    validate_shared_size(size, "an aggregate")
    ship_package(spark)
    partitions = items.getNumPartitions()
    finalize = finish if partitions == 1 else unchanged

    def combine_partition(
        source: int, partition_items: Iterable
    ) -> Iterator[tuple[int, int, Any]]:
        _freeze_worker_gc()
        totals = sum_by_key(
            pair for item in partition_items for pair in partials_of(item)
        )
        return ((key, source, finalize(total)) for key, total in totals.items())

    results = items.mapPartitionsWithIndex(combine_partition)
    num_cores = spark.sparkContext.defaultParallelism
    if _can_collect(partitions, size, finish):
        return _finalize_totals(results.collect(), partitions, finish)
    while partitions > 1:
        num_tasks = _num_merge_tasks(partitions * size, num_cores)
        partitions = math.ceil(partitions / _fan_in(size))
        results = _merge_rdd_partials(
            results,
            partitions,
            max(num_tasks, partitions),
            finish if partitions == 1 else unchanged,
        )
    collected = results.collect()
    # A fit runs hundreds of passes, so clean up shuffle files now instead of waiting for driver GC.
    results.cleanShuffleDependencies()
    return _finalize_totals(collected, partitions, finish)


def _merge_rdd_partials(
    results: RDD, num_parents: int, num_tasks: int, finalize: Callable
) -> RDD:
    """Run one shuffle that reduces each key to at most ``num_parents`` partial results."""

    def key_by_parent(
        result: tuple[int, int, Any],
    ) -> tuple[tuple[int, int], tuple[int, bytes]]:
        key, source, value = result
        return (int(key), source % num_parents), (
            source,
            pickle.dumps(value, pickle.HIGHEST_PROTOCOL),
        )

    def merge_partition(records: Iterable[tuple]) -> Iterator[tuple[int, int, Any]]:
        _freeze_worker_gc()
        for shuffle_key, group in groupby(sorted(records), itemgetter(0)):
            yield *shuffle_key, finalize(
                reduce(add, (pickle.loads(payload) for _, (_, payload) in group))
            )

    return (
        results.map(key_by_parent)
        .partitionBy(num_tasks, sum)
        .mapPartitions(merge_partition)
    )


def _num_merge_tasks(shuffled: int, num_cores: int) -> int:
    """Return the merge task count, capped at the core count unless each task would read too many bytes."""
    return max(
        min(math.ceil(shuffled / _MERGE_TASK_BYTES), num_cores),
        math.ceil(shuffled / _MAX_MERGE_TASK_BYTES),
    )


def _fan_in(size: int) -> int:
    return min(max(MAX_SHARED_BYTES // max(size, 1), MIN_FAN_IN), MAX_FAN_IN)


def _scan_fan_in(size: int) -> int:
    return min(max(_MAX_MERGE_TASK_BYTES // max(size, 1), _MIN_SCAN_FAN_IN), MAX_FAN_IN)


def _can_collect(partitions: int, size: int, finish: Callable) -> bool:
    max_bytes = (
        COLLECTED_BYTES
        if finish is unchanged
        else min(COLLECTED_BYTES, MAX_UNFINALIZED_BYTES)
    )
    return partitions <= 1 or (
        partitions <= MAX_FAN_IN and partitions * size <= max_bytes
    )


def _merge_partials(
    results: DataFrame, partitions: int, size: int, finish: Callable[[T], R]
) -> dict[int, R]:
    def merge_partition(
        finalize: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (key, parent), group in groupby(
            _deserialize_partials(batches, "key", "parent"), lambda entry: entry[:-1]
        ):
            yield _row(
                key, parent, finalize(reduce(add, (value for *_, value in group)))
            )

    while not _can_collect(partitions, size, finish):
        num_cores = results.sparkSession.sparkContext.defaultParallelism
        num_tasks = _num_merge_tasks(partitions * size, num_cores)
        partitions = math.ceil(partitions / _scan_fan_in(size))
        num_tasks = max(num_tasks, partitions)
        # Assign merges to tasks round-robin. They are few and large, so hash partitioning would cause skew.
        results = (
            results.withColumn("parent", col("source") % partitions)
            .repartitionById(
                num_tasks,
                pmod(
                    col("key") % num_tasks * partitions + col("parent"), num_tasks
                ).cast("int"),
            )
            .sortWithinPartitions("key", "parent", "source")
            .mapInArrow(
                partial(merge_partition, finish if partitions == 1 else unchanged),
                _PARTIALS_SCHEMA,
            )
        )
    return _finalize_totals(
        _deserialize_partials(results.toArrow().to_batches(), "key", "source"),
        partitions,
        finish,
    )


def _finalize_totals(
    collected: Iterable[tuple[int, int, Any]], partitions: int, finish: Callable[[T], R]
) -> dict[int, R]:
    totals = sum_by_key(
        (key, value)
        for key, _, value in sorted(collected, key=lambda entry: entry[:-1])
    )
    return (
        totals
        if partitions == 1
        else {key: finish(total) for key, total in totals.items()}
    )


def run_as_tasks(
    spark: SparkSession, solve: Callable[[T], R], problems: Sequence[T]
) -> list[R]:
    """Solve independent problems in parallel Spark tasks. Problem size must not grow with the row count."""
    ship_package(spark)
    num_tasks = max(min(len(problems), spark.sparkContext.defaultParallelism), 1)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            value for batch in batches for value in batch["id"].to_pylist()
        ):
            for index in range(task_id, len(problems), num_tasks):
                yield _row(index, task_id, solve(problems[index]))

    solutions_df = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        solve_partition, _PARTIALS_SCHEMA
    )
    return list(
        sum_by_key(
            _deserialize_partials(solutions_df.toArrow().to_batches(), "key")
        ).values()
    )


def _row(key: int, source: int, value: Any) -> pa.RecordBatch:
    payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {"key": [int(key)], "source": [source], "payload": [payload]}
    )


def _deserialize_partials(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Yield one tuple per row: the requested column values, followed by the deserialized partial result."""
    for batch in batches:
        values = (pickle.loads(payload.as_buffer()) for payload in batch["payload"])
        yield from zip(*(batch[name].to_pylist() for name in columns), values)
