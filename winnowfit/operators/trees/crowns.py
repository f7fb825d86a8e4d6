"""Build the top levels of forests from histograms, without shuffling rows.

Each tree weights each row by a Poisson draw from a hash of their ids, so its bootstrap sample needs no
storage and is independent of partitioning (Oza and Russell 2001). Passes split every root, and then
every node with too many rows for one task. The leaves of these *top trees* are called *cells*.
Trees that are shallow relative to their row count are built entirely this way and need no row shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np

from winnowfit.operators.blocks import HOLDOUT, Block, hash64, poisson, uniform
from winnowfit.operators.passes import MaterializedBlocks
from winnowfit.operators.trees.binning import Quantizer
from winnowfit.operators.trees.nodes import TreeLimits, Trees, narrowed
from winnowfit.operators.trees.splits import (
    TreeSample,
    SplitRule,
    Splits,
    compute_node_histograms,
    child_keys,
)

# Size limits for a cell. They affect where a split is computed, never which split is chosen.
CELL_ROWS = 2**18
MAX_SUBTREE_VALUES = 2**24
# Minimum rows per leaf at which the histograms of a whole tree are smaller than its row data.
SHALLOW_ROWS_PER_LEAF = 2**11
# Each task in a pass shuffles histograms for all its nodes. This limits the total size across tasks.
MAX_SHUFFLE_BYTES = 2**30

_MAX_PASS_BYTES = 2**28
_BINS_PER_CHUNK = 2**16
_TILE_DRAWS = 2**15
_FEATURES_PER_SPLIT = {
    "all": int,
    "third": lambda p: p / 3,
    "sqrt": math.sqrt,
    "log2": math.log2,
}


@dataclass(frozen=True)
class ForestVariant:
    """A prediction variant of a trained forest: its first ``trees`` trees, pruned to tighter ``limits``."""

    trees: int
    limits: TreeLimits = TreeLimits()


@dataclass(frozen=True)
class ForestSpec:
    """Training configuration for a forest, including its features, held-out fold and prediction variants.

    ``shadows`` are appended after ``columns``. They are features whose values are randomly resampled across all rows.
    """

    columns: tuple[int, ...]
    trees: int
    seed: int
    held_out: int = HOLDOUT
    bootstrap: bool = True
    max_features: str = "all"
    limits: TreeLimits = TreeLimits()
    readings: tuple[ForestVariant, ...] = ()
    shadows: tuple[int, ...] = ()

    @property
    def width(self) -> int:
        return len(self.columns) + len(self.shadows)

    @property
    def rule(self) -> SplitRule:
        features_per_split = max(
            int(_FEATURES_PER_SPLIT[self.max_features](self.width)), 1
        )
        return SplitRule(
            self.width, features_per_split, self.limits, random_ties=self.bootstrap
        )

    @property
    def cell_rows(self) -> int:
        return min(CELL_ROWS, MAX_SUBTREE_VALUES // self.width)

    def is_shallow(self, rows: int) -> bool:
        return rows >= SHALLOW_ROWS_PER_LEAF * 2**self.limits.max_depth

    def codes(self, quantizer: Quantizer, block: Block) -> np.ndarray:
        codes = block.select(self.columns).x
        if not self.shadows:
            return codes
        hashed_ids = hash64(block.row_id)
        streams = ~np.arange(len(self.shadows))
        quantiles = (
            _uniform_draws(hashed_ids, stream, self.seed)[0]
            for stream in streams[:, None]
        )
        return np.hstack(
            [codes, np.stack(list(map(quantizer.codes_at, self.shadows, quantiles))).T]
        )


def _uniform_draws(
    hashed_ids: np.ndarray, streams: np.ndarray, seed: int
) -> np.ndarray:
    return uniform(hashed_ids + hash64(streams)[:, None] * np.uint64(3), seed)


class TopTrees:
    """The top levels of a subset of the trees in forest ``number``. Leaves marked ``open`` can be split further."""

    def __init__(
        self,
        number: int,
        forest: ForestSpec,
        tree_ids: np.ndarray,
        quantizer: Quantizer,
        rows: int,
    ):
        self.number = number
        self.forest = forest
        self.tree_ids = tree_ids
        self.coding = quantizer
        self.trees = Trees.unsplit(
            np.zeros(len(tree_ids)), np.full(len(tree_ids), rows)
        )
        self.keys = hash64(hash64(tree_ids + 1) + np.uint64(forest.seed % 2**64))
        self.open = np.ones(len(tree_ids), bool)
        self._cell_rows = 0 if forest.is_shallow(rows) else forest.cell_rows

    @property
    def crowded(self) -> np.ndarray:
        return self.by_tree(
            self.open & ((self.trees.depth == 0) | (self.trees.rows > self._cell_rows))
        )

    def by_tree(self, mask: np.ndarray) -> np.ndarray:
        """Return the nodes selected by ``mask``, sorted by tree because that order routes rows fastest."""
        nodes = np.flatnonzero(mask)
        return nodes[self.trees.tree[nodes].argsort(kind="stable")]

    def outline(self) -> TopTrees:
        """Return a compact copy that supports only sampling and routing rows."""
        stripped, empty = copy(self), np.empty(0)
        stripped.trees = replace(
            replace(self.trees, value=empty, rows=empty).compact(), tree=self.trees.tree
        )
        return stripped

    def split(self, nodes: np.ndarray, splits: Splits) -> None:
        first_new, (rows, weight, target_sum) = (
            len(self.trees),
            splits.left + splits.right,
        )
        self.trees = trees = splits.applied(self.trees, nodes)
        trees.rows[nodes], trees.value[nodes], self.open[nodes] = (
            rows,
            target_sum / np.maximum(weight, 1),
            False,
        )
        self.keys = np.append(self.keys, child_keys(self.keys[nodes[splits.gain > 0]]))
        self.open = np.append(
            self.open,
            self.forest.limits.allow_split(
                trees.rows[first_new:], trees.depth[first_new:]
            ),
        )

    def samples(
        self, block: Block, groups: Sequence[np.ndarray]
    ) -> Iterator[TreeSample]:
        """Yield a quantized block's sampled rows for each group of leaves, ordered by leaf index within the group."""
        if self.forest.held_out != HOLDOUT:
            block = block.take(block.fold != self.forest.held_out)
        codes = self.forest.codes(self.coding, block)
        y = narrowed(block.y)
        weights = np.ones((len(self.tree_ids), len(block)), np.uint8)
        if self.forest.bootstrap:
            hashed_ids = hash64(block.row_id)
            tile_size = _TILE_DRAWS // (len(block) + 1) + 1
            active_trees = np.unique(self.trees.tree[np.concatenate(groups)])
            for tile in (
                active_trees[start : start + tile_size]
                for start in range(0, len(active_trees), tile_size)
            ):
                weights[tile] = poisson(
                    _uniform_draws(hashed_ids, self.tree_ids[tile], self.forest.seed),
                    np.ones(1),
                )
        for leaf_index, tree, row in self.routes(codes, groups, weights > 0):
            yield TreeSample(
                leaf_index,
                weights.take(tree * len(block) + row),
                y.take(row),
                codes.take(row, axis=0),
            )

    def routes(
        self,
        codes: np.ndarray,
        groups: Sequence[np.ndarray],
        mask: np.ndarray | bool = True,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route rows to each group of leaves, yielding (leaf index in group, tree, row) arrays ordered by leaf."""
        columns, mask = np.ascontiguousarray(codes.T), np.broadcast_to(
            mask, (len(self.tree_ids), len(codes))
        )

        @lru_cache(maxsize=1)
        def get_rows_by_leaf(tree: int) -> dict[int, np.ndarray]:
            return self.trees.arrivals(columns, tree, np.flatnonzero(mask[tree]))

        for leaves in groups:
            trees = self.trees.tree[leaves]
            rows = [
                get_rows_by_leaf(tree)[leaf]
                for tree, leaf in zip(trees.tolist(), leaves.tolist())
            ]
            leaf_indices = narrowed(np.arange(len(leaves)))
            sizes = np.fromiter(map(len, rows), int)
            yield leaf_indices.repeat(sizes), trees.repeat(sizes), np.concatenate(
                [np.empty(0, int), *rows]
            )


@dataclass(frozen=True)
class _Histograms:
    """Row counts, weights and target sums for one chunk of nodes, indexed by candidate feature, node and bin."""

    piece: int
    sums: Sequence[np.ndarray]

    def __add__(self, other: _Histograms) -> _Histograms:
        return _Histograms(
            self.piece,
            [np.add(*pair, dtype=float) for pair in zip(self.sums, other.sums)],
        )

    def __getstate__(self) -> dict:
        return {"piece": self.piece, "sums": list(map(narrowed, self.sums))}


# A TopTrees instance and a subset of its leaves.
_NodeChunk = tuple[TopTrees, np.ndarray]


def split_oversized_leaves(
    blocks: MaterializedBlocks, top_trees: Sequence[TopTrees]
) -> None:
    """Split the top trees until every cell fits in one task, limiting the histogram size aggregated per pass."""
    bins = int(top_trees[0].coding.bins.max())
    pass_bytes = min(_MAX_PASS_BYTES, MAX_SHUFFLE_BYTES // blocks.tasks)
    while True:
        chunks, used_bytes = [], 0
        for top in top_trees:
            node_bins = top.forest.rule.drawn * bins
            max_nodes = math.ceil(max(pass_bytes - used_bytes, 0) / (24 * node_bins))
            nodes, chunk_size = top.crowded[:max_nodes], math.ceil(
                _BINS_PER_CHUNK / node_bins
            )
            chunks += [
                (top, nodes[start : start + chunk_size])
                for start in range(0, len(nodes), chunk_size)
            ]
            used_bytes += 24 * node_bins * len(nodes)
        if not chunks:
            return
        rules = [(top.forest.rule, top.keys[nodes]) for top, nodes in chunks]
        best_splits = blocks.totals(
            partial(_compute_histograms, _strip_for_routing(chunks), bins),
            used_bytes,
            partial(_find_best_splits, rules),
        )
        for top, chunk_ids in groupby(
            best_splits, lambda chunk_id: chunks[chunk_id][0]
        ):
            nodes, splits = zip(
                *(
                    (chunks[chunk_id][1], best_splits[chunk_id])
                    for chunk_id in chunk_ids
                )
            )
            top.split(
                np.concatenate(nodes),
                Splits(*(np.concatenate(parts, axis=-1) for parts in zip(*splits))),
            )


def _strip_for_routing(pieces: Sequence[_NodeChunk]) -> list[_NodeChunk]:
    """Strip the trees to what a pass needs, because Spark keeps a file for every large closure it sends."""
    stripped = {top: top.outline() for top in {top for top, _ in pieces}}
    return [(stripped[top], nodes) for top, nodes in pieces]


def _compute_histograms(
    pieces: Sequence[_NodeChunk], bins: int, block: Block
) -> Iterator[tuple[int, _Histograms]]:
    grouped_samples = (
        top.samples(block, [nodes for _, nodes in chunks])
        for top, chunks in groupby(pieces, itemgetter(0))
    )
    for chunk_id, sample in enumerate(
        sample for samples in grouped_samples for sample in samples
    ):
        top, nodes = pieces[chunk_id]
        sizes = np.bincount(sample.node, None, len(nodes))
        candidates = top.forest.rule.candidates(top.keys[nodes])
        yield chunk_id, _Histograms(
            chunk_id,
            compute_node_histograms(
                sample.codes, sizes, candidates, sample.weight, sample.y, bins
            ),
        )


def _find_best_splits(
    rules: Sequence[tuple[SplitRule, np.ndarray]], histograms: _Histograms
) -> Splits:
    rule, keys = rules[histograms.piece]
    return rule.from_histograms(np.array(histograms.sums, float), keys)
