"""Split a corpus into shards that minimize the maximum shard size, using only DataFrame functions.

Identical texts form one atomic group. Groups are ordered by text digest, which also shuffles the
corpus deterministically, and each shard is a contiguous range of that order. Spark computes the
cumulative size at every group boundary. The minimum feasible capacity is then found by binary search
with a greedy feasibility check, which fetches boundaries to the driver only as needed.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from winnowfit.errors import InvalidInput
from winnowfit.llm.documents import select_texts, text_or_empty
from winnowfit.llm.groups import with_running_totals
from winnowfit.session import checkpoint

RECORD_OVERHEAD = 16
BOUNDARIES_PER_READ = 4096


class _Boundary(NamedTuple):
    """Cumulative group, byte and row counts at a candidate shard boundary."""

    groups: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    overhead: int = RECORD_OVERHEAD,
    per_read: int = BOUNDARIES_PER_READ,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row; slots are zero-based within each shard.

    A row's size is the UTF-8 length of its text plus ``overhead``. Identical texts share a shard, so a group
    larger than the mean shard size sets the capacity; null text is treated as empty. Within a group, rows are
    ordered by id, nulls first, and duplicate rows get adjacent slots. If there are fewer groups than shards,
    the trailing shards are empty. ``per_read`` limits how many boundaries the search fetches at once and
    does not affect the capacity.
    """
    return _compute_shard_assignments(docs, num_shards, overhead, per_read).drop(
        "digest"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    overhead: int = RECORD_OVERHEAD,
    column: str = "shard",
) -> None:
    """Write all rows and columns as Parquet to the new directory ``path``, partitioned by shard as ``<column>=N``.

    Reading a shard's files in filename order gives the row order of ``assign_shards``. Texts are shuffled
    once, into balanced range partitions, so a large shard is written by several tasks. Empty shards get no
    directory, and an input column matching ``column`` (case-insensitive) is replaced.
    """
    assignments = _compute_shard_assignments(
        docs, num_shards, overhead, BOUNDARIES_PER_READ
    )
    min_digests = sorted(
        digest
        for _, digest in assignments.groupBy("shard")
        .agg(F.hex(F.min("digest")))
        .collect()
    )
    keyed = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), _digest().alias("digest")
    )
    sorted_rows = (
        keyed.repartitionByRange("digest", "doc_id")
        .withColumn(
            "shard",
            _binary_search_floor(
                _array_literal(min_digests, "string"), num_shards, F.hex("digest")
            ),
        )
        .sortWithinPartitions("shard", "digest", "doc_id")
    )
    data_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != column.lower()
    ]
    sorted_rows.select(*data_columns, col("shard").alias(column)).write.partitionBy(
        column
    ).parquet(path)


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _compute_shard_assignments(
    docs: DataFrame, num_shards: int, overhead: int, per_read: int
) -> DataFrame:
    if min(num_shards, overhead, per_read) < 1:
        raise InvalidInput("shards, overhead and boundaries per read must be positive")
    size = octet_length("text").cast("long") + overhead
    derived_columns = {"size": size, "text_crc32": crc32("text"), "digest": _digest()}
    rows = checkpoint(select_texts(docs).withColumns(derived_columns).drop("text"))

    groups = rows.groupBy("digest").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    boundaries = with_running_totals(
        groups, ["digest"], groups=lit(1), size=col("size"), rows=col("rows")
    )
    search = _CapacitySearch(
        checkpoint(boundaries.select(*_Boundary._fields)), num_shards, per_read
    )
    offsets = _array_literal(boundary.rows for boundary in search.shard_starts())

    row_index = col("number") - 1
    return (
        with_running_totals(rows, ["digest", "doc_id"], number=lit(1))
        .withColumn("shard", _binary_search_floor(offsets, num_shards, row_index))
        .select(
            "doc_id",
            "digest",
            "size",
            "text_crc32",
            "shard",
            (row_index - get(offsets, "shard")).alias("slot"),
        )
    )


def _array_literal(values: Iterable, element_type: str = "long") -> Column:
    """Build a constant array, sent to Spark as a single literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element <= ``value``. The first element must not exceed ``value``."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(
        lit([2**bit for bit in reversed(range(length.bit_length()))]), lit(0), advance
    )


class _CapacitySearch:
    """Search a boundary table for the minimum shard capacity, caching a sparse subset of it on the driver."""

    def __init__(self, boundaries: DataFrame, num_shards: int, per_read: int):
        self._table = boundaries
        self._shards = num_shards
        self._per_read = per_read
        last_boundary = boundaries.agg(
            *(coalesce(F.max(name), lit(0)) for name in _Boundary._fields)
        ).first()
        self._known: list[_Boundary] = []
        self._learn([(0, 0, 0), last_boundary])
        self._total = self._sizes[-1]
        if self._is_gap(0):
            self._read_into([0], max(per_read, num_shards))

    def shard_starts(self) -> list[_Boundary]:
        """Return the shard start boundaries that best balance the remaining bytes at the minimum capacity."""
        capacity = bisect_left(range(self._total), True, key=self._fits)
        sizes, last = self._sizes, len(self._sizes) - 1
        earliest_starts = [last]
        for _ in range(1, self._shards):
            earliest_starts.append(
                bisect_left(sizes, sizes[earliest_starts[-1]] - capacity)
            )
        starts = [0]
        for remaining_shards in reversed(range(1, self._shards)):
            current = starts[-1]
            target = sizes[current] + (self._total - sizes[current]) // (
                remaining_shards + 1
            )
            upper = bisect_left(sizes, target)
            nearest = min(
                upper, max(upper - 1, 0), key=lambda index: abs(sizes[index] - target)
            )
            candidate = max(
                min(nearest, last - remaining_shards),
                current + 1,
                earliest_starts[remaining_shards],
            )
            starts.append(
                min(candidate, bisect_right(sizes, sizes[current] + capacity) - 1)
            )
        return [self._known[index] for index in starts]

    def _fits(self, capacity: int) -> bool:
        """Check feasibility by packing greedily twice: splitting only at cached boundaries, and anywhere in
        the gaps between them. These bound the true greedy splits; fetch more boundaries until both agree.
        """
        while True:
            lower = upper = 0
            unresolved_gaps = set()
            for _ in range(self._shards):
                first, last = (
                    bisect_right(self._sizes, start + capacity) - 1
                    for start in (lower, upper)
                )
                unresolved_gaps.update(filter(self._is_gap, range(first, last + 1)))
                lower, upper = self._sizes[first], (
                    upper + capacity if self._is_gap(last) else self._sizes[last]
                )
            if lower == self._total or upper < self._total:
                return lower == self._total
            self._read_into(sorted(unresolved_gaps)[: self._per_read], self._per_read)

    def _is_gap(self, index: int) -> bool:
        return (
            index + 1 < len(self._known)
            and self._known[index + 1].groups > self._known[index].groups + 1
        )

    def _read_into(self, gaps: list[int], count: int) -> None:
        num_parts = count // len(gaps) + 1
        positions = set()
        for gap in gaps:
            first, last = self._known[gap].groups, self._known[gap + 1].groups
            positions.update(
                first + (last - first) * part // num_parts
                for part in range(1, num_parts)
            )
        lookup_keys = self._table.sparkSession.range(1).select(
            explode(_array_literal(positions)).alias("groups")
        )
        self._learn(
            self._table.join(broadcast(lookup_keys), "groups", "left_semi").collect()
        )

    def _learn(self, boundaries: Iterable[tuple[int, int, int]]) -> None:
        self._known = sorted({*self._known, *map(_Boundary._make, boundaries)})
        self._sizes = [boundary.size for boundary in self._known]
