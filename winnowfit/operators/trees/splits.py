"""The split criterion for forest nodes, with histogram-based and sort-based split search.

A node splits at the bin boundary that most reduces squared error, if any does. Its *key*, a hash of
its position in its tree, sets the feature priority: the first features are its candidates, and ties go
to the earliest. Targets and weights are integers, so a node gets the same split from histograms
aggregated over all partitions as from sorting its rows in one task. Approximate scores only prune
features that cannot be best; close comparisons and all thresholds use exact sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from winnowfit.operators.blocks import hash64
from winnowfit.operators.trees.nodes import TreeLimits, Trees

# Features are searched in batches of about this many values so that they fit in the CPU cache.
_GROUP_CELLS = 2**14
_TILE_CELLS = 2**16
# Nodes with more rows than this use histograms. The sort-based search's cumulative sums must fit in 32 bits.
SORTED_ROWS = 256
# Up to this node size, the bitmask of any row subset fits in one byte.
_SUBSET_ROWS = 8
_PAIRED_ROWS = 2**14


class Splits(NamedTuple):
    """Each node's split, with the row count, weight and target sum of both sides. A gain of 0 means no split."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def applied(self, trees: Trees, nodes: np.ndarray) -> Trees:
        """Return the trees with the given nodes split and their children appended in the same order."""
        is_split = self.gain > 0
        new_trees = trees.split(
            nodes[is_split], self.feature[is_split], self.threshold[is_split]
        )
        row_counts, weight, target_sum = np.stack(
            [self.left[:, is_split], self.right[:, is_split]], axis=2
        ).reshape(3, -1)
        (
            new_trees.gain[nodes],
            new_trees.rows[len(trees) :],
            new_trees.value[len(trees) :],
        ) = (self.gain, row_counts, target_sum / weight)
        return new_trees


def child_keys(keys: np.ndarray) -> np.ndarray:
    return hash64(keys[:, None] + np.array([1, 2], np.uint64)).ravel()


@dataclass(frozen=True)
class SplitRule:
    """Selects each node's split from ``drawn`` of the ``width`` features. Without ``random_ties``, ties go
    to the lowest column index, which suits a single tree."""

    width: int
    drawn: int
    limits: TreeLimits
    random_ties: bool = True

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of candidate features per node, or a single column if all nodes share them."""
        features = np.arange(self.width)
        if self.drawn >= self.width:
            return features[:, None]
        return (
            _random_feature_priority(features, keys[:, None])
            .argpartition(self.drawn, axis=1)[:, : self.drawn]
            .T
        )

    def first_best(
        self, scores: np.ndarray, candidates: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate index and feature with the highest score per node, breaking ties by priority."""
        priority = (
            _random_feature_priority(candidates, keys)
            if self.random_ties
            else candidates.astype(np.uint64)
        )
        best_idx = np.where(
            scores == scores.max(axis=0), priority, np.iinfo(np.uint64).max
        ).argmin(axis=0)
        return (
            best_idx,
            candidates[best_idx, np.arange(len(keys)) % candidates.shape[1]],
        )

    def from_histograms(self, histograms: np.ndarray, keys: np.ndarray) -> Splits:
        """Find the best splits from row counts, weights and target sums, each indexed by candidate, node and bin."""
        left = histograms.cumsum(axis=3, dtype=float)
        totals = left[..., -1:]
        nodes = np.arange(len(keys))
        scores = _score_splits(
            left[2] * totals[1] - totals[2] * left[1],
            np.maximum(left[1] * (totals[1] - left[1]), 1),
        )
        scores *= np.minimum(left[0], totals[0] - left[0]) >= self.limits.min_leaf
        best_idx, feature = self.first_best(
            scores.max(axis=2), self.candidates(keys), keys
        )
        scores = scores[best_idx, nodes]
        left = left[:, best_idx, nodes]
        last_left_bin = scores.argmax(axis=1)
        best_left = left[:, nodes, last_left_bin]
        totals = left[:, :, -1]
        first_right_bin = (left[0] > best_left[0, :, None]).argmax(axis=1)
        gain = scores[nodes, last_left_bin] / np.maximum(totals[1], 1)
        return Splits(
            feature,
            (last_left_bin + first_right_bin) // 2,
            gain,
            best_left,
            totals - best_left,
        )

    def grow(self, sample: TreeSample, keys: np.ndarray, depth: np.ndarray) -> Trees:
        """Grow full subtrees from the nodes with these keys and depths, which ``sample.node`` indexes from 0."""
        codes = np.ascontiguousarray(sample.codes)
        weight = sample.weight.astype(np.int64)
        y = sample.y.astype(np.int64)
        row_counts, weight_sum, target_sum = (
            np.bincount(sample.node, values, len(keys))
            for values in (None, weight, weight * y)
        )
        levels, frontier, row_idx = (
            [],
            Trees.unsplit(target_sum / np.maximum(weight_sum, 1), row_counts),
            sample.node.argsort(kind="stable"),
        )
        while (can_split := self.limits.allow_split(frontier.rows, depth)).any():
            row_idx, nodes = row_idx.compress(
                can_split.repeat(frontier.rows)
            ), np.flatnonzero(can_split)
            keys, depth, sizes = (
                values.take(nodes) for values in (keys, depth, frontier.rows)
            )
            splits, row_idx = _TreeLevel(
                codes, row_idx, sizes, weight.take(row_idx), y.take(row_idx)
            ).best_splits(self, keys)
            parents, frontier = splits.applied(frontier, nodes).cut_at(len(frontier))
            levels.append(parents)
            is_split = splits.gain > 0
            row_idx, keys, depth = (
                row_idx[is_split.repeat(sizes)],
                child_keys(keys[is_split]),
                depth[is_split].repeat(2) + 1,
            )
        return Trees.joined([*levels, frontier])


class TreeSample(NamedTuple):
    """Training rows for trees: each row's current node, number of times sampled, target and bin codes."""

    node: np.ndarray
    weight: np.ndarray
    y: np.ndarray
    codes: np.ndarray


def compute_column_histograms(
    codes: np.ndarray, values: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sum the per-row values by column and bin.

    With more rows than bin pairs, each scatter-add fills a joint histogram of two columns, whose marginals are the sums.
    """
    n_rows, n_columns = codes.shape
    if n_rows < n_bins**2:
        histograms = np.zeros((n_columns, n_bins), values.dtype)
        for histogram, column in zip(histograms, codes.T):
            np.add.at(histogram, column.astype(np.intp), values)
        return histograms
    pairs = np.ascontiguousarray(
        np.pad(codes, ((0, 0), (0, 1))) if n_columns % 2 else codes
    ).view("<u2")
    joint_histograms = np.zeros((pairs.shape[1], n_bins, n_bins), values.dtype)
    for batch in (
        slice(start, start + _PAIRED_ROWS) for start in range(0, n_rows, _PAIRED_ROWS)
    ):
        flat_idx = pairs[batch] - (pairs[batch] >> 8) * np.uint16(256 - n_bins)
        for joint_histogram, column in zip(joint_histograms, flat_idx.T):
            np.add.at(
                joint_histogram.reshape(-1), column.astype(np.intp), values[batch]
            )
    return np.stack(
        [joint_histograms.sum(axis=1), joint_histograms.sum(axis=2)], axis=1
    ).reshape(-1, n_bins)[:n_columns]


def compute_node_histograms(
    codes: np.ndarray,
    sizes: np.ndarray,
    candidates: np.ndarray,
    weight: np.ndarray,
    y: np.ndarray,
    n_bins: int,
) -> list[np.ndarray]:
    """Compute row counts, weights and target sums by candidate, node and bin. Rows must be ordered by node."""
    n_candidates = len(candidates)
    batch_size = max(_GROUP_CELLS // len(candidates), 1)
    weight = weight.astype(np.int64)
    weighted_y = weight * y.astype(np.int64)
    # Pack all three into one integer so a single scatter-add sums them, in row chunks too short to overflow it.
    weight_bits, target_bits = (
        int(np.abs(values).max(initial=0)).bit_length()
        for values in (weight, weighted_y)
    )
    count_bits = (63 - weight_bits - target_bits) // 3
    max_chunk_rows = 2**count_bits - 1
    low_bits = 2 * count_bits + weight_bits
    packed_stats = (weighted_y << low_bits) + (weight << count_bits) + 1
    n_chunks = sizes // max_chunk_rows + 1
    packed_sums = np.zeros((n_chunks.sum(), n_candidates * n_bins), np.int64)
    first_chunks = n_chunks.cumsum() - n_chunks
    starts = (sizes.cumsum() - sizes - first_chunks * max_chunk_rows).repeat(
        n_chunks
    ) + np.arange(len(packed_sums)) * max_chunk_rows
    bin_offsets = np.tile(np.arange(n_candidates) * n_bins, batch_size)
    chunk_nodes = np.arange(len(sizes)).repeat(n_chunks)
    for chunk_sums, node, (start, stop) in zip(
        packed_sums, chunk_nodes, pairwise([*starts.tolist(), len(y)])
    ):
        for batch_start in range(start, stop, batch_size):
            batch = slice(batch_start, min(batch_start + batch_size, stop))
            batch_codes = codes[batch]
            if n_candidates < codes.shape[1]:
                batch_codes = batch_codes.take(candidates[:, node], axis=1)
            flat_idx = batch_codes.ravel().astype(np.intp)
            flat_idx += bin_offsets[: len(flat_idx)]
            np.add.at(chunk_sums, flat_idx, packed_stats[batch].repeat(n_candidates))
    histograms = [
        packed_sums & max_chunk_rows,
        (packed_sums & 2**low_bits - 1) >> count_bits,
        packed_sums >> low_bits,
    ]
    if len(packed_sums) > len(sizes):
        histograms = [
            np.stack(
                [part.sum(axis=0) for part in np.split(histogram, first_chunks[1:])]
            )
            for histogram in histograms
        ]
    return [
        histogram.reshape(len(sizes), n_candidates, n_bins).swapaxes(0, 1)
        for histogram in histograms
    ]


def _random_feature_priority(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return pseudorandom feature priorities for each key. Lower values come first."""
    return hash64(features + 1) * (keys | np.uint64(1))


def _score_splits(imbalance: np.ndarray, weight_product: np.ndarray) -> np.ndarray:
    """Return each split's gain times its node's weight. ``imbalance`` is the left residual sum times that weight."""
    scores = np.square(imbalance, dtype=float)
    scores /= weight_product
    return scores


@cache
def _subset_membership(size: int) -> np.ndarray:
    """Return an indicator matrix, indexed by row and subset bitmask, for a node with ``size`` rows."""
    return (np.arange(2**size) >> np.arange(size)[:, None] & 1).astype(float)


# Node indices, and a score per node and candidate that is highest for the candidates with the best split.
_SplitSearchResult = tuple[np.ndarray, np.ndarray]


class _SplitCandidates(NamedTuple):
    """Per candidate feature: the row sort order, and the score, left weight and imbalance of a split after each row."""

    order: np.ndarray
    scores: np.ndarray
    mass: np.ndarray
    imbalance: np.ndarray


class _TreeLevel:
    """The rows of many nodes, stored contiguously by node so that split search is vectorized across nodes."""

    def __init__(
        self,
        codes: np.ndarray,
        row_idx: np.ndarray,
        sizes: np.ndarray,
        weight: np.ndarray,
        y: np.ndarray,
    ):
        self._codes = codes
        self._row = row_idx
        self._sizes = sizes
        self._weight = weight
        self._y = y
        self._starts = sizes.cumsum() - sizes
        self._mass, self._total = (
            np.add.reduceat(values, self._starts) for values in (weight, weight * y)
        )
        self._mass_of = self._mass.repeat(sizes)
        # Residuals sum to zero within each node, so one cumulative sum works for all nodes.
        self._residual = weight * (y * self._mass_of - self._total.repeat(sizes))

    def best_splits(
        self, rule: SplitRule, keys: np.ndarray
    ) -> tuple[Splits, np.ndarray]:
        """Return the best splits and the row indices, reordered so that each node's left side comes first."""
        feature = self._best_features(rule, keys)
        (order,), (scores,), (left_weight,), (imbalance,) = self._cuts(
            feature[None], rule.limits.min_leaf
        )
        best_scores = np.maximum.reduceat(scores, self._starts)
        row_idx = self._row.take(order)
        best_positions = np.flatnonzero(scores == best_scores.repeat(self._sizes))
        last_left = best_positions[best_positions.searchsorted(self._starts)]
        totals = np.stack([self._sizes, self._mass, self._total])
        left_target_sum = (
            imbalance[last_left] + self._total * left_weight[last_left]
        ) // self._mass
        left = np.stack(
            [last_left + 1 - self._starts, left_weight[last_left], left_target_sum]
        )
        threshold = (
            self._codes[row_idx[last_left], feature].astype(int)
            + self._codes[row_idx[last_left + 1], feature]
        ) // 2
        return (
            Splits(feature, threshold, best_scores / self._mass, left, totals - left),
            row_idx,
        )

    def _best_features(self, rule: SplitRule, keys: np.ndarray) -> np.ndarray:
        """Return each node's best split feature, or an arbitrary one if no split has positive gain."""
        candidates = rule.candidates(keys)
        min_leaf = rule.limits.min_leaf
        if len(candidates) * len(self._row) <= _GROUP_CELLS:
            return rule.first_best(
                self._best_of_cuts(candidates, min_leaf), candidates, keys
            )[1]
        feature = np.empty(len(keys), int)
        candidates_by_node = np.broadcast_to(candidates, (len(candidates), len(keys)))
        order = (
            self._sizes.clip(max=SORTED_ROWS + 1)
            .astype(np.int16)
            .argsort(kind="stable")
        )
        size_buckets = np.split(
            order,
            [
                np.count_nonzero(self._sizes <= max_rows)
                for max_rows in (_SUBSET_ROWS, SORTED_ROWS)
            ],
        )
        for search, bucket_nodes in zip(
            (self._search_subsets, self._search_sorted, self._search_binned),
            size_buckets,
        ):
            for nodes, best_scores in (
                search(bucket_nodes, candidates_by_node, min_leaf)
                if len(bucket_nodes)
                else ()
            ):
                batch_candidates = (
                    candidates if candidates.shape[1] == 1 else candidates[:, nodes]
                )
                feature[nodes] = rule.first_best(
                    best_scores.T, batch_candidates, keys[nodes]
                )[1]
        return feature

    def _tiles(
        self, nodes: np.ndarray, n_candidates: int, max_size_ratio: float
    ) -> Iterator[np.ndarray]:
        """Batch nodes of ascending size into cache-sized tiles whose node sizes differ by at most ``max_size_ratio``."""
        sizes, start = self._sizes[nodes], 0
        while start < len(nodes):
            max_rows = int(sizes[start] * max_size_ratio)
            cells_per_node = max(
                max_rows * n_candidates, 2 ** min(max_rows, _SUBSET_ROWS)
            )
            tile = nodes[start : sizes.searchsorted(max_rows, "right")][
                : _TILE_CELLS // cells_per_node + 1
            ]
            yield tile
            start += len(tile)

    def _places(self, nodes: np.ndarray) -> np.ndarray:
        """Return the positions of the given nodes' rows within this level."""
        sizes = self._sizes[nodes]
        return np.arange(sizes.sum()) + (
            self._starts[nodes] - sizes.cumsum() + sizes
        ).repeat(sizes)

    def _codes_at(
        self, positions: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return bin codes indexed by position, node and candidate."""
        row_idx = self._row.take(positions)
        n_features = self._codes.shape[1]
        if len(candidates) == n_features:
            return self._codes.take(row_idx, axis=0)
        return self._codes.take(
            row_idx[:, :, None] * n_features + candidates[:, nodes].T
        )

    def _search_subsets(
        self, bucket_nodes: np.ndarray, candidates: np.ndarray, min_leaf: float
    ) -> Iterator[_SplitSearchResult]:
        """Score all row subsets, which is cheap for tiny nodes, then look up each split by its left-side bitmask."""
        for nodes in self._tiles(bucket_nodes, len(candidates), 1):
            membership = _subset_membership(int(self._sizes[nodes[0]]))
            positions, left_counts = self._starts[nodes] + np.arange(len(membership))[
                :, None
            ], membership.sum(axis=0)
            weight_product, imbalance = (
                values.take(positions.T).astype(float) @ membership
                for values in (self._weight, self._residual)
            )
            weight_product *= weight_product[:, -1:] - weight_product
            weight_product[
                :,
                np.minimum(left_counts, len(membership) - left_counts)
                < max(min_leaf, 1),
            ] = np.inf
            codes = self._codes_at(positions, nodes, candidates).reshape(
                len(membership), -1
            )
            subset_idx = np.zeros(codes.shape, np.uint8)
            for row_codes in codes[::-1]:
                subset_idx += subset_idx
                subset_idx += (row_codes <= codes).view(np.uint8)
            subset_idx = subset_idx.astype(np.intp)
            subset_idx += (np.arange(len(nodes)) << len(membership)).repeat(
                len(candidates)
            )
            yield nodes, _score_splits(imbalance, weight_product).take(
                subset_idx, mode="wrap"
            ).max(axis=0).reshape(len(nodes), -1)

    def _search_sorted(
        self, nodes: np.ndarray, candidates: np.ndarray, min_leaf: float
    ) -> Iterator[_SplitSearchResult]:
        """Prune candidates by approximate score, then compute exact scores for nodes with several remaining."""
        tiles = self._tiles(nodes, len(candidates), 1.4)
        best_scores = np.concatenate(
            [self._contenders(tile, candidates, min_leaf) for tile in tiles],
            dtype=float,
        )
        node_idx, candidate_idx = np.nonzero(
            (best_scores > 0) & (best_scores.sum(axis=1, keepdims=True) > 1)
        )
        if len(node_idx):
            positions = self._places(nodes[node_idx])
            features = candidates[candidate_idx, nodes[node_idx]]
            shortlist = _TreeLevel(
                self._codes,
                self._row[positions],
                self._sizes[nodes[node_idx]],
                self._weight[positions],
                self._y[positions],
            )
            (best_scores[node_idx, candidate_idx],) = shortlist._best_of_cuts(
                features[None], min_leaf
            )
        yield nodes, best_scores

    def _contenders(
        self, nodes: np.ndarray, candidates: np.ndarray, min_leaf: float
    ) -> np.ndarray:
        """Flag the candidates that may give each node's best split. Work arrays are indexed by position, node and candidate.

        Each sort key packs a bin code followed by 24 bits of the residual, whose lowest bits are replaced by the weight.
        One cumulative sum therefore yields the exact weight and approximate imbalance of every split.
        """
        sizes = self._sizes[nodes]
        node_weight = self._mass[nodes]
        row_offset = np.arange(sizes.max())[:, None]
        quantization_step = 1 << int(node_weight.max()).bit_length()
        positions = self._starts[nodes] + np.minimum(row_offset, sizes - 1)
        weight = self._weight.take(positions)
        residual = self._residual.take(positions)
        max_residual = np.abs(residual).max(axis=0)
        scaled = residual * ((2**23 - quantization_step) / np.maximum(max_residual, 1))
        packed_stats = (
            np.rint((scaled - weight) / quantization_step) * quantization_step + weight
        ).astype(np.int32)
        sort_keys = self._codes_at(positions, nodes, candidates).astype(np.uint32)
        sort_keys <<= 24
        # Pad smaller nodes with entries that sort last.
        sort_keys |= np.where(row_offset < sizes, packed_stats & 0xFFFFFF, -1).view(
            np.uint32
        )[:, :, None]
        sort_keys.sort(axis=0)
        cumulative = (sort_keys[:-1] << 8).view(np.int32)
        cumulative >>= 8
        for previous, current in pairwise(cumulative.reshape(len(cumulative), -1)):
            current += previous
        left_weight = (cumulative & quantization_step - 1).astype(np.float32)
        scores = cumulative.astype(np.float32)
        # An infinite right weight zeroes the score of a split that leaves too few rows on either side.
        is_valid = np.minimum(row_offset + 1, sizes - row_offset - 1)[:-1] >= max(
            min_leaf, 1
        )
        left_weight *= (
            np.where(is_valid, node_weight, np.inf).astype(np.float32)[:, :, None]
            - left_weight
        )
        scores *= scores
        # Ensure that every valid split has a positive score.
        scores += 1
        scores /= left_weight
        sort_keys >>= 24
        scores *= sort_keys[1:] != sort_keys[:-1]
        # Quantization error is at most half a step per row, so sqrt(score) is off by at most that times sqrt(weight).
        sqrt_scores = np.sqrt(scores.max(axis=0))
        tolerance = quantization_step * np.sqrt(node_weight) + 2
        lower_bound = np.where(
            max_residual > 0, sqrt_scores.max(axis=1) * (1 - 1e-5) - tolerance, np.inf
        )
        return sqrt_scores > lower_bound.clip(0)[:, None]

    def _search_binned(
        self, bucket_nodes: np.ndarray, candidates: np.ndarray, min_leaf: float
    ) -> Iterator[_SplitSearchResult]:
        n_bins = int(self._codes.max()) + 1
        batch_size = _TILE_CELLS // 2 // (n_bins * len(candidates)) + 1
        for nodes in (
            bucket_nodes[start : start + batch_size]
            for start in range(0, len(bucket_nodes), batch_size)
        ):
            sizes, node_weight, target_sum = (
                values[nodes, None] for values in (self._sizes, self._mass, self._total)
            )
            positions = self._places(nodes)
            codes = self._codes.take(self._row[positions], axis=0)
            histograms = compute_node_histograms(
                codes,
                sizes[:, 0],
                candidates[:, nodes],
                self._weight[positions],
                self._y[positions],
                n_bins,
            )
            left_weight, left_target_sum = (
                histogram.cumsum(axis=2) for histogram in histograms[1:]
            )
            scores = _score_splits(
                left_target_sum * node_weight - left_weight * target_sum,
                np.maximum(left_weight * (node_weight - left_weight), 1),
            )
            if min_leaf > 1:
                left_counts = histograms[0].cumsum(axis=2)
                scores *= np.minimum(left_counts, sizes - left_counts) >= min_leaf
            yield nodes, scores.max(axis=2).T

    def _best_of_cuts(self, features: np.ndarray, min_leaf: float) -> np.ndarray:
        """Return the best split score for each row of ``features`` and each node."""
        return np.maximum.reduceat(
            self._cuts(features, min_leaf).scores, self._starts, axis=1
        )

    def _cuts(self, features: np.ndarray, min_leaf: float) -> _SplitCandidates:
        sizes = self._sizes
        node_start = self._starts.repeat(self._sizes)
        row_offset = np.arange(len(self._row)) - node_start
        offset_bits = int(sizes.max() - 1).bit_length()
        # Each sort key packs the node index, the bin code and the row offset within the node.
        key_dtype = np.uint32 if len(sizes) << 8 + offset_bits <= 2**32 else np.int64
        column_idx = (
            features if features.shape[1] == 1 else features.repeat(sizes, axis=1)
        )
        sort_keys = self._codes.take(
            column_idx + self._row * self._codes.shape[1]
        ).astype(key_dtype)
        sort_keys <<= offset_bits
        sort_keys |= (np.arange(len(sizes)) << 8 + offset_bits).astype(
            key_dtype
        ).repeat(sizes) | row_offset.astype(key_dtype)
        sort_keys.sort(axis=1)
        order = (sort_keys & (1 << offset_bits) - 1) + node_start
        left_weight = self._weight.take(order)
        imbalance = self._residual.take(order)
        left_weight[:, self._starts[1:]] -= self._mass[:-1]
        for values in (left_weight, imbalance):
            values.cumsum(axis=1, out=values)
        weight_product = (self._mass_of - left_weight) * left_weight
        weight_product[:, self._starts + sizes - 1] = 1
        scores = _score_splits(imbalance, weight_product)
        sort_keys >>= offset_bits
        scores[:, :-1] *= sort_keys[:, 1:] > sort_keys[:, :-1]
        if min_leaf > 1:
            scores *= (
                np.minimum(row_offset + 1, sizes.repeat(sizes) - row_offset - 1)
                >= min_leaf
            )
        return _SplitCandidates(order, scores, left_weight, imbalance)
