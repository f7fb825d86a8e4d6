"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray code order.

Fingerprints that are adjacent in Gray order share many bits. Each index node covers a contiguous range
and stores a *mask* of the bits on which its fingerprints agree, plus their values (the *pattern*).
A mismatch on a masked bit applies to the whole subtree, so a search accumulates mismatches as it
descends and prunes the subtree once they exceed the maximum distance. See Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).

The index has two tiers. Sorted fingerprints are split into *pages* of bounded size. Nodes above the
pages are DataFrames traversed with joins; nodes within a page are arrays local to one task. Dense
regions just produce more pages, so task size stays bounded and no fingerprints reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from winnowfit.llm.groups import shuffle_partitions
from winnowfit.session import checkpoint, ship_package

PAGE_SIZE = 2**15

_FAN_OUT_BITS = 6
_PAGES_PER_RUN = 64
_PROBE_BATCH_SIZE = 1024
_PAGE_SCHEMA = "part long, place long, mask long, pattern long, ranks binary"


class PageIndex:
    """Binary tree index over one page. Each node's mask excludes bits already covered by its ancestors."""

    def __init__(self, ranks: np.ndarray):
        self.fingerprints = from_gray_rank(ranks)
        padded = np.append(self.fingerprints, np.uint64(0))
        start = np.array([0])
        stop = np.array([len(ranks)])
        parent_mask = np.zeros(1, np.uint64)
        self._levels = []
        while len(start):
            bounds = np.column_stack([start, stop]).ravel()
            pattern = np.bitwise_and.reduceat(padded, bounds)[::2]
            mask = ~(pattern ^ np.bitwise_or.reduceat(padded, bounds)[::2])
            is_internal = stop - start > 1
            first_child = np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1)
            self._levels.append((mask & ~parent_mask, pattern, first_child, start))
            start = start[is_internal]
            stop = stop[is_internal]
            splits = _find_split_points(ranks, start, stop)
            start = np.column_stack([start, splits]).ravel()
            stop = np.column_stack([splits, stop]).ravel()
            parent_mask = mask[is_internal].repeat(2)

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and fingerprint indices of all pairs within Hamming distance ``max_distance``."""
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), int)
        distances = np.zeros(len(probes), np.uint8)
        matches = []
        for mask, pattern, first_child, start in self._levels:
            distances += np.bitwise_count(
                (probes[probe_idx] ^ pattern[node_idx]) & mask[node_idx]
            )
            in_range = distances <= max_distance
            child = first_child[node_idx]
            leaf_hits = np.flatnonzero(in_range & (child < 0))
            internal_hits = np.flatnonzero(in_range & (child >= 0))
            matches.append((probe_idx[leaf_hits], start[node_idx[leaf_hits]]))
            probe_idx = np.tile(probe_idx[internal_hits], 2)
            distances = np.tile(distances[internal_hits], 2)
            node_idx = np.concatenate([child[internal_hits], child[internal_hits] + 1])
        return tuple(map(np.concatenate, zip(*matches)))


def from_gray_rank(ranks: np.ndarray) -> np.ndarray:
    return ranks ^ (ranks >> np.uint64(1))


def _find_split_points(
    ranks: np.ndarray, start: np.ndarray | int, stop: np.ndarray | int
) -> np.ndarray:
    """For each range of sorted, distinct ranks, return the index where the highest varying bit becomes 1."""
    last_rank = ranks[stop - 1]
    varying_bits = ranks[start] ^ last_rank
    for shift in (1, 2, 4, 8, 16, 32):
        varying_bits = varying_bits | (varying_bits >> np.uint64(shift))
    return np.searchsorted(ranks, last_rank & ~(varying_bits >> np.uint64(1)))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``max_distance`` bits.

    Each page pair emits only a spanning forest of its matches, so dense clusters produce few edges.
    """
    ship_package(fingerprints.sparkSession)
    ranks = fingerprints.select(col("fingerprint").alias("rank")).distinct()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks = ranks.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    unsigned_order = (col("rank") < 0, col("rank"))
    sorted_ranks = ranks.repartitionByRange(*unsigned_order).sortWithinPartitions(
        *unsigned_order
    )
    sorted_ranks = sorted_ranks.withColumn("part", spark_partition_id())
    pages = checkpoint(
        sorted_ranks.mapInArrow(partial(_paginate, page_size), _PAGE_SCHEMA)
    )

    max_partition_id, max_page_idx = pages.agg(F.max("part"), F.max("place")).first()
    page_bits = (max_page_idx or 0).bit_length()
    pages = pages.withColumn("node", shiftleft("part", page_bits) + col("place"))
    num_levels = max(
        math.ceil(((max_partition_id or 0).bit_length() + page_bits) / _FAN_OUT_BITS), 1
    )
    page_ranks = pages.select("node", "ranks")
    return (
        _candidate_page_pairs(
            pages.select("node", "mask", "pattern"), num_levels, max_distance
        )
        .join(page_ranks.toDF("a", "probes").hint("merge"), "a")
        .repartition(shuffle_partitions(pages), "b")
        .join(page_ranks.toDF("b", "ranks").hint("merge"), "b")
        .mapInArrow(partial(_link_pages, max_distance), "a long, b long")
    )


def _paginate(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    page_idx = 0
    for chunk in _buffer_batches(batches, page_size * _PAGES_PER_RUN):
        for ranks in _split_into_pages(
            chunk["rank"].to_numpy().view(np.uint64), page_size
        ):
            fingerprints = from_gray_rank(ranks).view(np.int64)
            pattern = np.bitwise_and.reduce(fingerprints)
            mask = ~(pattern ^ np.bitwise_or.reduce(fingerprints))
            page = {
                "part": chunk["part"][0].as_py(),
                "place": page_idx,
                "mask": mask,
                "pattern": pattern,
            }
            yield pa.RecordBatch.from_pylist([page | {"ranks": ranks.tobytes()}])
            page_idx += 1


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_pages(ranks: np.ndarray, page_size: int) -> Iterator[np.ndarray]:
    """Split ranks into pages on the highest varying bit, rather than evenly, to maximise shared bits per page."""
    if len(ranks) <= page_size:
        yield ranks
    else:
        for subrange in np.split(ranks, [_find_split_points(ranks, 0, len(ranks))]):
            yield from _split_into_pages(subrange, page_size)


def _candidate_page_pairs(
    nodes: DataFrame, num_levels: int, max_distance: int
) -> DataFrame:
    """Return the node pairs ``a <= b`` that are not pruned by their own or their ancestors' bit patterns."""
    parent_mask = bit_and("mask").bitwiseAND(
        bitwise_not(bit_and("pattern").bitwiseXOR(bit_or("pattern")))
    )
    parents = nodes.groupBy(shiftright("node", _FAN_OUT_BITS).alias("parent")).agg(
        parent_mask.alias("shared"),
        bit_and("pattern").alias("common"),
        collect_list(struct("node", "mask", "pattern")).alias("children"),
    )
    if num_levels == 1:
        parent_pairs = parents.select(
            col("children").alias("lefts"), col("children").alias("rights")
        )
    else:
        parent_nodes = parents.drop("children").toDF("node", "mask", "pattern")
        children = parents.select("parent", "children")
        parent_pairs = (
            _candidate_page_pairs(parent_nodes, num_levels - 1, max_distance)
            .join(children.toDF("a", "lefts"), "a")
            .join(children.toDF("b", "rights"), "b")
        )
    return (
        parent_pairs.select(explode("lefts").alias("x"), "rights")
        .select("x", explode("rights").alias("y"))
        .filter(col("x.node") <= col("y.node"))
        .filter(
            expr("bit_count((x.pattern ^ y.pattern) & x.mask & y.mask)") <= max_distance
        )
        .select(col("x.node").alias("a"), col("y.node").alias("b"))
    )


def _link_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexed_page_id = index = None
    for batch in batches:
        for page_id, ranks, probe_ranks in zip(
            batch["b"].to_pylist(), batch["ranks"], batch["probes"]
        ):
            if page_id != indexed_page_id:
                indexed_page_id = page_id
                index = PageIndex(np.frombuffer(ranks.as_py(), np.uint64))
            probes = from_gray_rank(np.frombuffer(probe_ranks.as_py(), np.uint64))
            edges = np.empty((2, 0), np.uint64)
            for probe_batch in np.array_split(
                probes, math.ceil(len(probes) / _PROBE_BATCH_SIZE)
            ):
                probe_idx, match_idx = index.search(probe_batch, max_distance)
                edges = _spanning_forest(
                    np.hstack(
                        [edges, [probe_batch[probe_idx], index.fingerprints[match_idx]]]
                    )
                )
            yield pa.record_batch(list(edges.view(np.int64)), names=["a", "b"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := root[endpoints[:, endpoints[0] != endpoints[1]]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]].copy(order="C")
