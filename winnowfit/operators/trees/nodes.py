"""Multiple regression trees stored in one set of flat arrays for vectorized evaluation."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from winnowfit.catalog import Params

# Traverse one split at a time when trees average at most _FEW_NODES nodes and there are at least _MANY_ROWS rows.
_FEW_NODES, _MANY_ROWS = 2**7, 2**12
# All rows traverse this many levels in lockstep. Below that, only rows that have not reached a leaf continue.
_SHARED_LEVELS = 12


def narrowed(whole: np.ndarray) -> np.ndarray:
    """Downcast integer values to the smallest signed type that holds them."""
    return whole.astype(np.min_scalar_type(-1 - int(np.abs(whole).max(initial=0))))


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria for tree growth."""

    max_depth: float = math.inf
    max_leaves: float = math.inf
    min_leaf: float = 1
    min_split: float = 2

    @classmethod
    def of(cls, params: Params) -> TreeLimits:
        return cls(
            max_depth=params.get("max_depth") or math.inf,
            max_leaves=params.get("max_leaf_nodes") or math.inf,
            min_leaf=params.get("min_samples_leaf", 1),
            min_split=params.get("min_samples_split", 2),
        )

    @property
    def leaves(self) -> float:
        """The maximum number of leaves a tree can have."""
        return min(2**self.max_depth, self.max_leaves)

    def allow_split(self, rows: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return (rows >= max(self.min_split, 2 * self.min_leaf)) & (
            depth < self.max_depth
        )


@dataclass(frozen=True)
class Trees:
    """Trees stored as parallel node arrays. A split routes a row to ``left`` if its feature is at most the
    threshold, otherwise to ``left + 1``; a leaf points to itself. ``tree`` is each node's zero-based tree index.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    depth: np.ndarray
    tree: np.ndarray

    @classmethod
    def unsplit(cls, value: np.ndarray, rows: np.ndarray) -> Trees:
        node_ids = np.arange(len(value))
        zeros = np.zeros(len(value), dtype=int)
        return cls(
            zeros, zeros + np.inf, node_ids, zeros + 0.0, value, rows, zeros, node_ids
        )

    @classmethod
    def joined(cls, chunks: Sequence[Trees]) -> Trees:
        """Concatenate consecutive chunks of nodes, as produced by ``cut_at``."""
        combined = cls(
            *map(np.concatenate, zip(*(vars(chunk).values() for chunk in chunks)))
        )
        sizes = np.fromiter(map(len, chunks), int)
        return replace(
            combined, left=combined.left + (sizes.cumsum() - sizes).repeat(sizes)
        )

    def cut_at(self, node: int) -> tuple[Trees, Trees]:
        """Return the nodes before ``node`` and the rest. Child indices are relative to each chunk's first node."""
        head, tail = (
            Trees(*(arr[span] for arr in vars(self).values()))
            for span in (slice(node), slice(node, None))
        )
        return head, replace(tail, left=tail.left - node)

    def __len__(self) -> int:
        return len(self.left)

    def compact(self) -> Trees:
        """Return a downcast copy with only what is needed to predict quantized rows. Values are rounded to integers."""
        int_fields = {
            name: narrowed(getattr(self, name))
            for name in ("feature", "left", "rows", "depth", "tree")
        }
        threshold = self.threshold.astype(np.float16)
        value = narrowed(np.rint(self.value))
        return Trees(threshold=threshold, value=value, gain=np.empty(0), **int_fields)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    @property
    def is_split(self) -> np.ndarray:
        return self.threshold < np.inf

    def split(
        self, nodes: np.ndarray, feature: np.ndarray, threshold: np.ndarray
    ) -> Trees:
        """Append two children for each of ``nodes``. The caller must fill in their values and row counts."""
        children = len(self) + np.arange(2 * len(nodes))
        parents = nodes.repeat(2)
        zeros = np.zeros_like(children)
        grown = Trees(
            np.concatenate([self.feature, zeros]),
            np.concatenate([self.threshold, zeros + np.inf]),
            np.concatenate([self.left, children]),
            np.concatenate([self.gain, zeros]),
            np.concatenate([self.value, zeros]),
            np.concatenate([self.rows, zeros]),
            np.concatenate([self.depth, self.depth[parents] + 1]),
            np.concatenate([self.tree, self.tree[parents]]),
        )
        grown.feature[nodes], grown.threshold[nodes], grown.left[nodes] = (
            feature,
            threshold,
            children[::2],
        )
        return grown

    def kept_splits(self, limits: TreeLimits) -> np.ndarray:
        """Return a mask of the splits that best-first growth would make under tighter limits."""
        allowed = (
            self.is_split
            & (self.depth < limits.max_depth)
            & (self.rows >= limits.min_split)
        )
        if limits.max_leaves == math.inf:
            return allowed
        split_mask = np.zeros_like(allowed)
        gain = np.where(allowed, self.gain, -np.inf).tolist()
        left = self.left.tolist()
        for root in self.roots:
            leaves = [(-gain[root], root)]
            while len(leaves) < limits.max_leaves and leaves[0][0] < math.inf:
                _, node = heapq.heappop(leaves)
                split_mask[node] = True
                for child in (left[node], left[node] + 1):
                    heapq.heappush(leaves, (-gain[child], child))
        return split_mask

    def pruned(self, limits: TreeLimits) -> Trees:
        """Return the trees that tighter limits would have grown, so one fit can serve a whole parameter grid."""
        split_mask = self.kept_splits(limits)
        threshold = np.where(split_mask, self.threshold, np.inf)
        left = np.where(split_mask, self.left, np.arange(len(self)))
        return replace(
            self, threshold=threshold, left=left, gain=self.gain * split_mask
        )

    def stops(self, limits: TreeLimits, nodes: np.ndarray) -> np.ndarray:
        """Return where the path to each of ``nodes`` ends under a lower ``max_depth`` or a higher ``min_split``."""
        if limits.max_depth == math.inf and limits.min_split <= 2:
            return nodes
        parent = np.arange(len(self))
        split_nodes = np.flatnonzero(self.is_split)
        parent[self.left[split_nodes]] = parent[self.left[split_nodes] + 1] = (
            split_nodes
        )
        unsplittable = (self.depth >= limits.max_depth) | (self.rows < limits.min_split)
        while (
            is_pruned := unsplittable[parent[nodes]] & (parent[nodes] != nodes)
        ).any():
            nodes = np.where(is_pruned, parent[nodes], nodes)
        return nodes

    def leaves(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index per tree and row. ``roots`` can select different trees for each row."""
        if (
            roots is None
            and x.dtype == np.uint8
            and len(x) >= _MANY_ROWS
            and len(self) <= _FEW_NODES * len(self.roots)
        ):
            return self._leaves_by_split(x)
        roots = self.roots[:, None] if roots is None else roots
        flat_x = x.ravel()
        row_start = np.arange(len(x)) * x.shape[1]
        node = roots + np.zeros(len(x), dtype=int)

        def descend(node: np.ndarray, start: np.ndarray) -> np.ndarray:
            return self.left.take(node) + (
                flat_x.take(start + self.feature.take(node)) > self.threshold.take(node)
            )

        levels = int(self.depth.compress(self.is_split).max(initial=-1)) + 1
        for _ in range(min(levels, _SHARED_LEVELS)):
            node = descend(node, row_start)
        if levels > _SHARED_LEVELS:
            active_idx = np.arange(node.size)
            active_nodes = node.ravel()
            while len(
                active_idx := active_idx.compress(
                    is_internal := self.left.take(active_nodes) != active_nodes
                )
            ):
                active_nodes = descend(
                    active_nodes.compress(is_internal),
                    row_start.take(active_idx % len(x)),
                )
                node.put(active_idx, active_nodes)
        return node

    def _leaves_by_split(self, codes: np.ndarray) -> np.ndarray:
        """Find leaves one split at a time, as comparing whole byte columns is far cheaper than per-row node lookups."""
        node = self.roots.astype(np.min_scalar_type(len(self)))[:, None].repeat(
            len(codes), axis=1
        )
        get_column = cache(lambda feature: codes[:, feature].copy())
        for split in np.flatnonzero(self.is_split).tolist():
            current = node[self.tree[split]]
            right = get_column(self.feature[split]) > math.floor(self.threshold[split])
            current += (current == split) * (
                right + node.dtype.type(self.left[split] - split)
            )
        return node.astype(int)

    def arrivals(
        self, columns: np.ndarray, root: int, row_idx: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group row indices by the leaf they reach in one tree. ``columns`` holds an array of bin codes per feature."""
        rows_by_leaf, stack = {}, [(root, row_idx)]
        while stack:
            node, row_idx = stack.pop()
            if (left := int(self.left[node])) == node:
                rows_by_leaf[node] = row_idx
            else:
                right = columns[self.feature[node]].take(row_idx) > int(
                    self.threshold[node]
                )
                stack += (left, row_idx.compress(~right)), (
                    left + 1,
                    row_idx.compress(right),
                )
        return rows_by_leaf

    def predict(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        return self.value.take(self.leaves(x, roots))
