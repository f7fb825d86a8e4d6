"""Fully grown trees and random forests: the same model at any data size, with only the top levels collected.

A fully grown tree has about as many nodes as there are rows, so it can be neither collected nor
broadcast. It is grown in two parts, using the same split rule:

1. Its top levels are split using histograms of all rows, until each leaf (a *cell*) fits in a task.
2. The sampled rows of each cell are shuffled to a task as one byte per feature. The task grows the
   subtrees for a *bundle* of cells. For a stored model, the subtrees become rows of a table.
3. Rows to predict are routed through the top trees locally, then shuffled to the task that grows their
   subtrees or reads them from that table. Spark aggregates the votes or the importances.

On a large table the trees are grown in batches, and the shuffle files of each batch are released
before the next one starts, so a forest's disk usage does not grow with its number of trees.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, starmap
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    first,
    from_json,
    get,
    lit,
    posexplode,
    sequence,
)

from winnowfit.catalog import DEFAULT_BINS, DEFAULT_SEED
from winnowfit.operators.blocks import Block
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.partials import (
    aggregate_rdd_by_key,
    validate_shared_size,
    sum_by_key,
)
from winnowfit.operators.rows import Rows, SparkRows
from winnowfit.operators.trees.binning import Quantizer
from winnowfit.operators.trees.crowns import (
    TopTrees,
    ForestSpec,
    split_oversized_leaves,
)
from winnowfit.operators.trees.nodes import TreeLimits, Trees
from winnowfit.operators.trees.splits import TreeSample
from winnowfit.session import MaterialisedTable
from winnowfit.sources.frames import union_all

T = TypeVar("T")

# Maximum total rows sampled by the trees in a batch, unless a single tree needs more.
GROVE_ROWS = 2**32
# Approximate shuffle size limit per batch, unless it would leave too few trees to amortize each pass.
TREE_BATCH_BYTES = 2**30
MIN_TREES_PER_BATCH = 8

_BUNDLE_ROWS, _BUNDLE_VALUES = 2**14, 2**21
_BYTES_PER_NODE = 80
_MIN_BLOCK_ROWS, _MAX_BLOCK_ROWS = 2**12, 2**16
_MAX_PARTITIONS = 100_000
# Number of input partitions whose votes are aggregated by one task.
_VOTE_FAN_IN = 8
# Target rows per subtree traversal, to amortize an overhead that grows with the number of nodes.
_PREDICT_BATCH_ROWS = 2**16
_RECORD_BATCH_BYTES = 2**22
_PAYLOAD_SCHEMA = "bundle int, copy int, payload binary"
_VOTES_SCHEMA = Block.SCHEMA + ", forest int"


@dataclass(frozen=True)
class _SubtreeBundle:
    """A group of cells from one ``TopTrees`` that is processed by a single task."""

    crown: TopTrees
    cells: np.ndarray

    def grow(self, samples: Iterable[TreeSample]) -> Trees:
        top = self.crown
        sample = TreeSample(*map(np.concatenate, zip(*samples)))
        return top.forest.rule.grow(
            sample, top.keys[self.cells], top.trees.depth[self.cells]
        )

    def gains(self, subtrees: Trees) -> tuple[int, np.ndarray]:
        return _compute_feature_gains(
            self.crown,
            replace(subtrees, tree=self.crown.trees.tree[self.cells][subtrees.tree]),
        )

    def reader(self, subtrees: Trees | None) -> Callable[[np.ndarray, Block], Block]:
        """Return a function that maps cell indices and quantized rows to summed votes per row and variant.

        A variant is an entry of ``forest.readings``: a tree count and limits at which to evaluate the forest.
        """
        top_nodes = self.crown.trees
        variants = self.crown.forest.readings
        if subtrees is None:
            subtrees = Trees.unsplit(
                top_nodes.value[self.cells], top_nodes.rows[self.cells]
            )
        cell = self.cells[subtrees.tree]
        with_absolute_depth = replace(
            subtrees, depth=subtrees.depth + top_nodes.depth[cell]
        )

        def get_node_values(limits: TreeLimits) -> np.ndarray:
            top_stop = top_nodes.stops(limits, self.cells)[subtrees.tree]
            subtree_stop = with_absolute_depth.stops(limits, np.arange(len(subtrees)))
            return np.rint(
                np.where(
                    top_stop == cell,
                    subtrees.value[subtree_stop],
                    top_nodes.value[top_stop],
                )
            )

        values_by_limits = {
            limits: get_node_values(limits)
            for limits in {variant.limits for variant in variants}
        }
        votes = [
            values_by_limits[v.limits]
            * (self.crown.tree_ids[top_nodes.tree[cell]] < v.trees)
            for v in variants
        ]

        def sum_votes(cell_idx: np.ndarray, rows: Block) -> Block:
            leaf = subtrees.leaves(rows.x, cell_idx)
            _, first_idx, inverse = np.unique(
                rows.row_id, return_index=True, return_inverse=True
            )
            return replace(
                rows.take(first_idx),
                x=np.column_stack([np.bincount(inverse, v[leaf]) for v in votes]),
            )

        return sum_votes


@dataclass(frozen=True)
class _CompressedPayload:
    """A wrapper that is compressed with zstd when pickled and unpickles as its content.

    Bin codes leave bits unused but rarely repeat, so Spark's own codec saves little.
    """

    content: Any

    def __reduce__(self) -> tuple:
        pickled = pickle.dumps(self.content, pickle.HIGHEST_PROTOCOL)
        return _decompress_payload, (
            pa.compress(pickled, "zstd", asbytes=True),
            len(pickled),
        )


def _decompress_payload(packed: bytes, size: int) -> Any:
    return pickle.loads(pa.decompress(packed, size, "zstd"))


def _compute_feature_gains(top: TopTrees, trees: Trees) -> tuple[int, np.ndarray]:
    """Return the forest ID of ``top`` and the gains of ``trees``, summed per tree of that forest and feature."""
    shape = top.forest.trees, top.forest.width
    flat_idx = top.tree_ids[trees.tree] * top.forest.width + trees.feature
    return top.number, np.bincount(flat_idx, trees.gain, math.prod(shape)).reshape(
        shape
    )


class TreeBatch:
    """A batch of trees grown together: their completed top trees, with the cells grouped into bundles."""

    def __init__(self, top_trees: Sequence[TopTrees]):
        self.crowns, self.bundles = top_trees, []
        for top in top_trees:
            open_cells, final_cells = map(
                top.by_tree, (top.open, ~top.open & ~top.trees.is_split)
            )
            bucket = top.trees.rows[open_cells].cumsum() // min(
                _BUNDLE_ROWS, _BUNDLE_VALUES // top.forest.width
            )
            groups = [
                *np.split(open_cells, np.flatnonzero(np.diff(bucket)) + 1),
                final_cells,
            ]
            self.bundles += [
                _SubtreeBundle(top, group) for group in groups if len(group)
            ]

    def _by_crown(
        self,
    ) -> Iterator[tuple[TopTrees, Sequence[int], Sequence[np.ndarray]]]:
        for top, group in groupby(enumerate(self.bundles), lambda pair: pair[1].crown):
            yield top, *zip(*((bundle_id, bundle.cells) for bundle_id, bundle in group))

    def samples(self, block: Block) -> Iterator[tuple[int, TreeSample]]:
        """Yield the ID of each bundle still to be grown, with its sampled rows from this block."""
        quantized = self.crowns[0].coding.coded(block)
        for top, bundle_ids, groups in self._by_crown():
            samples = top.samples(
                quantized, [cells[top.open[cells]] for cells in groups]
            )
            yield from (
                (bundle_id, sample)
                for bundle_id, sample in zip(bundle_ids, samples)
                if len(sample.y)
            )

    def arrivals(self, block: Block) -> Iterator[tuple[int, np.ndarray, Block]]:
        """Route each forest's held-out fold to its bundles, yielding bundle ID, cell indices and quantized rows."""
        for top, bundle_ids, groups in self._by_crown():
            held_out = block.take(block.fold == top.forest.held_out)
            held_out = replace(
                held_out, x=top.forest.codes(top.coding, top.coding.coded(held_out))
            )
            routes = zip(bundle_ids, top.routes(held_out.x, groups))
            yield from (
                (i, cell_idx, held_out.take(row_idx))
                for i, (cell_idx, _, row_idx) in routes
                if len(row_idx)
            )

    def _partitions(self, rows: SparkRows) -> int:
        cores = rows.frame.sparkSession.sparkContext.defaultParallelism
        return min(
            len(self.bundles), max(2 * cores, len(self.bundles) // 16), _MAX_PARTITIONS
        )

    @property
    def _rows_to_grow(self) -> list[float]:
        return [
            bundle.crown.trees.rows[bundle.cells] @ bundle.crown.open[bundle.cells]
            for bundle in self.bundles
        ]

    def _dealt(self, payloads_df: DataFrame, partitions: int) -> DataFrame:
        """Repartition bundles to balance training rows. Bundles with none, and all replicas, go round-robin."""
        sizes = self._rows_to_grow
        tasks = [
            task if sizes[i] else i
            for i, task in enumerate(_assign_balanced_tasks(sizes, partitions))
        ]
        task = get(from_json(lit(str(tasks)), "array<int>"), "bundle")
        return payloads_df.repartitionById(partitions, task + col("copy"))

    def _drawn(self, rows: SparkRows) -> DataFrame:
        def serialize_samples(block: Block) -> Iterator[pa.RecordBatch]:
            return _serialize_payloads(
                (i, 0, _CompressedPayload(sample)) for i, sample in self.samples(block)
            )

        return rows.flat_map(serialize_samples, _PAYLOAD_SCHEMA)

    def _dealt_samples(self, rows: SparkRows) -> DataFrame:
        return self._dealt(
            self._drawn(rows), self._partitions(rows)
        ).sortWithinPartitions("bundle")

    def _grown(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Trees]]:
        return (
            (i, self.bundles[i].grow(samples))
            for i, samples in _deserialize_payloads(batches)
        )

    def subtrees(self, rows: SparkRows) -> DataFrame:
        """Return a DataFrame of serialized subtrees, with one row per grown bundle."""

        def grow_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_payloads(
                (bundle_id, 0, trees.compact())
                for bundle_id, trees in self._grown(batches)
            )

        return self._dealt_samples(rows).mapInArrow(grow_partition, _PAYLOAD_SCHEMA)

    def gains(self, rows: Rows) -> Iterator[tuple[int, np.ndarray]]:
        """Yield partial sums of each forest's decrease in squared error, by tree and feature."""
        yield from (_compute_feature_gains(top, top.trees) for top in self.crowns)
        if not any(top.open.any() for top in self.crowns):
            return
        if isinstance(rows, GroupRows):
            bundle_samples = (
                (self.bundles[bundle_id], sample)
                for bundle_id, sample in self.samples(rows.block)
            )
            yield from (
                bundle.gains(bundle.grow([sample])) for bundle, sample in bundle_samples
            )
            return

        def sum_partition_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gains = sum_by_key(
                self.bundles[bundle_id].gains(trees)
                for bundle_id, trees in self._grown(batches)
            )
            return _serialize_payloads([(0, 0, gains)])

        size = sum(8 * top.forest.trees * top.forest.width for top in self.crowns)
        rdd = (
            self._dealt_samples(rows)
            .mapInArrow(sum_partition_gains, _PAYLOAD_SCHEMA)
            .rdd
        )
        totals = aggregate_rdd_by_key(
            rows.frame.sparkSession,
            rdd,
            lambda row: pickle.loads(row.payload).items(),
            size,
        )
        rdd.cleanShuffleDependencies(blocking=True)
        yield from totals.items()

    def votes(
        self, source: DataFrame | SparkRows, scoring_rows: SparkRows
    ) -> DataFrame:
        """Return votes in ``_VOTES_SCHEMA``, from a table of subtrees or the training rows to grow them on.

        To handle skew, a bundle that receives too many rows is replicated and its rows are spread across the
        replicas. Only then are the subtrees grown up front and shuffled; otherwise they stay in the task that
        grows them.
        """
        replicas = self._copies(scoring_rows)
        if isinstance(source, SparkRows):
            grow_first = any(
                count > 1 and rows for count, rows in zip(replicas, self._rows_to_grow)
            )
            source = self.subtrees(source) if grow_first else self._drawn(source)

        def route_rows(block: Block) -> Iterator[pa.RecordBatch]:
            salt = hash((int(block.row_id[0]),))
            return _serialize_payloads(
                (i, salt % replicas[i], routed) for i, *routed in self.arrivals(block)
            )

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle_id, payloads in _deserialize_payloads(batches):
                bundle, trees = self.bundles[bundle_id], None
                for payload_type, group in groupby(payloads, type):
                    if payload_type is Trees:
                        (trees,) = group
                    elif payload_type is TreeSample:
                        trees = bundle.grow(group).compact()
                    else:
                        for votes in starmap(
                            bundle.reader(trees), _concat_bundle_rows(group)
                        ):
                            yield votes.to_arrow(
                                forest=np.full(
                                    len(votes), bundle.crown.number, np.int32
                                )
                            )

        counts = from_json(lit(str(replicas)), "array<int>")
        replicated_df = source.withColumn(
            "copy", explode(sequence(lit(0), get(counts, "bundle") - 1))
        )
        routed_df = scoring_rows.flat_map(route_rows, _PAYLOAD_SCHEMA)
        payloads_df = replicated_df.withColumn("is_tree", lit(True)).unionByName(
            routed_df, allowMissingColumns=True
        )
        df = self._dealt(payloads_df, max(self._partitions(scoring_rows), *replicas))
        return df.sortWithinPartitions("bundle", "copy", desc("is_tree")).mapInArrow(
            compute_votes, _VOTES_SCHEMA
        )

    def _copies(self, scoring_rows: SparkRows) -> list[int]:
        limit = min(top.forest.cell_rows for top in self.crowns)
        row_counts = np.ones(len(self.bundles))

        def count_routed_rows(block: Block) -> np.ndarray:
            counts = np.zeros(len(self.bundles))
            for bundle_id, cell_idx, _ in self.arrivals(block):
                counts[bundle_id] = len(cell_idx)
            return counts

        if scoring_rows.count > limit:
            row_counts += scoring_rows.total(count_routed_rows, row_counts.nbytes)
        return (
            np.ceil(row_counts / limit).clip(max=_MAX_PARTITIONS).astype(int).tolist()
        )


def _assign_balanced_tasks(sizes: Sequence[float], num_tasks: int) -> list[int]:
    """Return a task ID for each size, assigning the largest first, each to the least loaded task."""
    loads = [(0, task) for task in range(num_tasks)]
    assignments = [0] * len(sizes)
    for i in np.argsort(sizes, kind="stable")[::-1]:
        load, assignments[i] = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], assignments[i]))
    return assignments


def _batch_by_size(
    items: Iterable[T], size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, ending each batch once its total size reaches ``target_size``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size(item)
        if total >= target_size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _concat_bundle_rows(
    routed_rows: Iterable[tuple[np.ndarray, Block]],
) -> Iterator[tuple[np.ndarray, Block]]:
    """Concatenate the small groups of rows routed from each block to a bundle into larger batches."""
    for batch in _batch_by_size(
        routed_rows, lambda routed: len(routed[0]), _PREDICT_BATCH_ROWS
    ):
        cell_idx, *arrays = map(
            np.concatenate,
            zip(*((idx, b.row_id, b.fold, b.y, b.x) for idx, b in batch)),
        )
        yield cell_idx, Block(*arrays)


def _serialize_payloads(
    contents: Iterable[tuple[int, int, Any]],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"bundle": pa.int32(), "copy": pa.int32(), "payload": pa.binary()}
    )
    records = (
        (bundle, copy, pickle.dumps(content, pickle.HIGHEST_PROTOCOL))
        for bundle, copy, content in contents
    )
    for batch in _batch_by_size(
        records, lambda record: len(record[-1]), _RECORD_BATCH_BYTES
    ):
        yield pa.record_batch(list(zip(*batch)), schema)


def _deserialize_payloads(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator]]:
    """Yield the bundle ID and unpickled payloads per bundle replica. Input must be sorted by bundle and copy."""
    columns = (
        batch.select(["bundle", "copy", "payload"]).to_pydict().values()
        for batch in batches
    )
    records = (row for batch_columns in columns for row in zip(*batch_columns))
    for (bundle_id, _), group in groupby(records, itemgetter(0, 1)):
        yield bundle_id, (pickle.loads(payload) for *_, payload in group)


def _estimate_shuffle_bytes(forest: ForestSpec, rows: Rows) -> int:
    """Estimate one tree's shuffle size: its sampled rows and, when predicting, its nodes and one fold's votes."""
    sampled_rows = (
        0
        if forest.is_shallow(rows.count)
        else rows.count * (1 - forest.bootstrap / math.e)
    )
    predict_bytes = 32 * sampled_rows + rows.count / rows.folds * (
        forest.width + 48 + 8 * len(forest.readings)
    )
    return int(
        sampled_rows * (forest.width + 6) + bool(forest.readings) * predict_bytes
    )


def _plan_tree_batches(
    rows: Rows, forests: Sequence[ForestSpec]
) -> Iterator[list[tuple[int, int]]]:
    """Yield the ``(forest_id, tree_id)`` pairs that make up each tree batch."""
    batch, batch_bytes = [], 0
    for forest_id, forest in enumerate(forests):
        tree_bytes = _estimate_shuffle_bytes(forest, rows)
        for tree_id in range(forest.trees):
            over_budget = (
                len(batch) >= MIN_TREES_PER_BATCH
                and batch_bytes + tree_bytes > TREE_BATCH_BYTES
            )
            if over_budget or len(batch) >= max(GROVE_ROWS // rows.count, 1):
                yield batch
                batch, batch_bytes = [], 0
            batch.append((forest_id, tree_id))
            batch_bytes += tree_bytes
    if batch:
        yield batch


def grow_tree_batches(
    rows: Rows, forests: Sequence[ForestSpec], max_bins: int = DEFAULT_BINS
) -> Iterator[TreeBatch]:
    """Yield the forests' trees in batches, with their top levels grown. A small group already fits in one cell."""
    quantizer = Quantizer.fit(rows, max_bins)
    unsplit_batches = (
        [
            TopTrees(
                forest_id,
                forests[forest_id],
                np.array([tree_id for _, tree_id in group]),
                quantizer,
                rows.count,
            )
            for forest_id, group in groupby(batch, itemgetter(0))
        ]
        for batch in _plan_tree_batches(rows, forests)
    )
    if isinstance(rows, GroupRows):
        yield from map(TreeBatch, unsplit_batches)
        return
    rows_per_core = (
        rows.count // rows.frame.sparkSession.sparkContext.defaultParallelism
    )
    with rows.viewed(quantizer.coded).as_blocks(
        min(max(rows_per_core, _MIN_BLOCK_ROWS), _MAX_BLOCK_ROWS)
    ).held() as quantized:
        for top_trees in unsplit_batches:
            split_oversized_leaves(quantized, top_trees)
            validate_shared_size(
                _BYTES_PER_NODE * sum(len(top.trees) for top in top_trees),
                "the top of the trees",
            )
            yield TreeBatch(top_trees)


def compute_importances_per_forest(
    rows: Rows, forests: Sequence[ForestSpec], max_bins: int = DEFAULT_BINS
) -> list[np.ndarray]:
    """Return, per forest, each feature's share of a tree's decrease in squared error, averaged over the trees."""
    importances = []
    partial_gains = (
        part
        for batch in grow_tree_batches(rows, forests, max_bins)
        for part in batch.gains(rows)
    )
    for gains in sum_by_key(partial_gains).values():
        shares = (
            gains / gains.sum(axis=1, keepdims=True).clip(np.finfo(float).tiny)
        ).sum(axis=0)
        # Round away floating-point differences caused by summation order.
        importances.append(np.round(shares / (shares.sum() or 1), 12))
    return importances


def compute_forest_importance(
    rows: Rows,
    columns: Iterable[int],
    trees: int,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> np.ndarray:
    """Return the feature importances of a single forest of fully grown trees."""
    return compute_importances_per_forest(
        rows, [ForestSpec(tuple(columns), trees, seed)], max_bins
    )[0]


def predict_forests(
    batches: Iterable[tuple[TreeBatch, DataFrame | SparkRows]], scoring_rows: SparkRows
) -> DataFrame:
    """Return ``forest, reading, fold, row_id, y_true, y_pred`` for the ``scoring_rows`` in each forest's
    held-out fold, given tree batches paired with their subtrees or training rows.

    Vote sums are carried into the next batch only for a forest that continues in that batch.
    """
    finished_dfs, latest, forest_ids, forests = [], None, [], {}
    cores = scoring_rows.frame.sparkSession.sparkContext.defaultParallelism
    for batch, source in batches:
        votes_df = batch.votes(source, scoring_rows)
        quantizer = batch.crowns[0].coding
        first_id = batch.crowns[0].number
        superseded = latest if forest_ids == [first_id] else None
        if first_id in forest_ids:
            votes_df = votes_df.unionByName(
                latest.rows.filter(col("forest") == first_id)
            )
        if latest and not superseded:
            finished_dfs.append(latest.rows.filter(col("forest") != first_id))
        forest_ids = [top.number for top in batch.crowns]
        forests |= {top.number: top.forest for top in batch.crowns}
        variant_ids = range(max(len(forest.readings) for forest in forests.values()))
        vote_sums = array(
            *(F.sum(get("x", variant_id)) for variant_id in variant_ids)
        ).alias("x")
        sums_df = votes_df.groupBy("forest", "fold", "row_id").agg(
            first("y").alias("y"), vote_sums
        )
        # Spark does not automatically coalesce the small partitions of a cached result.
        latest = MaterialisedTable(
            sums_df.coalesce(max(cores, scoring_rows.partitions // _VOTE_FAN_IN)),
            "votes",
        )
        if superseded:
            superseded.drop()

    sums_df = union_all([*finished_dfs, latest.rows])
    tree_counts_json = str(
        [[variant.trees for variant in forest.readings] for forest in forests.values()]
    )
    num_trees = get(
        get(from_json(lit(tree_counts_json), "array<array<int>>"), "forest"), "reading"
    )
    return (
        sums_df.select(
            "forest",
            "fold",
            "row_id",
            col("y").alias("y_true"),
            posexplode("x").alias("reading", "sum"),
        )
        .dropna(subset="sum")
        .withColumn(
            "y_pred",
            col("sum") / num_trees * float(quantizer.unit) + float(quantizer.origin),
        )
        .drop("sum")
    )


def predict_group(
    rows: GroupRows, forest: ForestSpec, max_bins: int, held_out: Block
) -> np.ndarray:
    """Fit a forest on a small group and return its predictions per variant and row of the held-out fold."""
    sums = np.zeros((len(held_out), len(forest.readings)))
    indexed = replace(held_out, row_id=np.arange(len(held_out)))
    for batch in grow_tree_batches(rows, [forest], max_bins):
        samples = dict(batch.samples(rows.block))
        for bundle_id, *routed in batch.arrivals(indexed):
            bundle = batch.bundles[bundle_id]
            votes = bundle.reader(
                bundle.grow([samples[bundle_id]]) if bundle_id in samples else None
            )(*routed)
            sums[votes.row_id] += votes.x
    return (
        Quantizer.fit(rows, max_bins)
        .from_units(sums / [variant.trees for variant in forest.readings])
        .T
    )
