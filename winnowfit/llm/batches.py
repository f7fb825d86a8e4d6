"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from winnowfit.llm.documents import text_or_empty
from winnowfit.session import ship_package
from winnowfit.sources.frames import repartition_if_small

T = TypeVar("T")

BATCH_BYTES = 2**21

# Spark config for the size of Arrow batches sent to Python, and the reduced limit applied if it is unset.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**23

# An odd multiplier for polynomial hashes modulo 2**64: the golden ratio as a 64-bit fraction.
_HASH_BASE = 0x9E3779B97F4A7C15
_DEFAULT_LENGTH_BITS = 17

# State of each Python worker: the id of its most recent operation and that operation's cached object.
_worker_cache: dict[str, Any] = {}


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` to batches with about ``batch_bytes`` in their ``text`` column.

    ``work`` returns a dict of columns. Any ``schema`` columns it omits are copied from the input batch.
    """
    return df.mapInArrow(_make_task(df.sparkSession, work, schema, batch_bytes), schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Filter rows by ``text`` in a single scan without a join, preserving all columns.

    ``predicate`` returns a boolean mask per batch. Null text is passed as empty, and only ``text`` leaves the JVM.
    """
    task = _make_task(
        docs.sparkSession,
        lambda batch: {"kept": predicate(batch)},
        "kept boolean",
        BATCH_BYTES,
    )

    @arrow_udf("boolean")
    def should_keep(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch["kept"]
            for batch in task(pa.record_batch({"text": array}) for array in texts)
        )

    # Mark the UDF nondeterministic so Spark does not push the filter below the repartition of a small input.
    return repartition_if_small(docs).where(
        should_keep.asNondeterministic()(text_or_empty())
    )


def get_or_create_cached(factory: Callable[[], T]) -> T:
    """Return an object for use in ``work``, cached until the worker runs a different text operation."""
    if "helper" not in _worker_cache:
        _worker_cache["helper"] = factory()
    return _worker_cache["helper"]


def _make_task(
    spark: SparkSession, work: Callable, schema: str, batch_bytes: int
) -> Callable:
    ship_package(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return partial(
        _process_batches,
        uuid.uuid4(),
        work,
        to_arrow_schema(StructType.fromDDL(schema)),
        batch_bytes,
    )


def _process_batches(
    operation: uuid.UUID,
    work: Callable,
    schema: pa.Schema,
    batch_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if _worker_cache.get("operation") != operation:
        _worker_cache.clear()
        _worker_cache["operation"] = operation
    for batch in batches:
        for sub_batch in _split_batch(batch, batch_bytes):
            yield pa.RecordBatch.from_pydict(
                dict(zip(sub_batch.schema.names, sub_batch.columns)) | work(sub_batch),
                schema,
            )
        # Workers are reused, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // batch_bytes, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the texts as bytes. Their ``lower`` and ``split`` only handle ASCII letters and whitespace."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def unicode_texts(batch: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in utf8_texts(batch)]


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of unsigned values. High bits are the best mixed."""
    num_windows = len(values) - window_size + 1
    if num_windows < 1:
        return np.empty(0, np.uint64)
    powers, inverse_powers = _hash_base_powers(
        max(len(values).bit_length(), _DEFAULT_LENGTH_BITS)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverse_powers[
        :num_windows
    ]


@lru_cache(maxsize=1)
def _hash_base_powers(length_bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.full(2**length_bits, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
