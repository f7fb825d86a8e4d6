"""ReliefF for a continuous target (Robnik-Sikonja and Kononenko 2003).

A feature's weight is the mean, over all rows, of how much more it differs from the row's nearest
misses than from its nearest hits. An exact neighbour search for every row takes quadratic time, so:

1. The feature space is recursively split on the highest-variance feature into buckets of bounded size.
   Each row is compared with its nearest neighbours within its bucket, which takes linear time.
2. In high dimensions, bucket boundaries bias that mean too much for a reliable ranking. Exact neighbours
   are therefore also computed for random batches (waves) of rows, and the mean difference corrects
   the weights. Waves are processed until the standard error of that correction is small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np

from winnowfit.catalog import DEFAULT_SEED
from winnowfit.operators.blocks import Block, uniform
from winnowfit.operators.moments import ColumnSummary
from winnowfit.operators.partials import unchanged
from winnowfit.operators.passes import BlockSource
from winnowfit.operators.rows import Rows
from winnowfit.operators.trees.nodes import Trees

BUCKET_ROWS = 2048
WAVE_ROWS = 2048

# Memory limit for all region statistics. Regions left larger than a bucket are hashed into several buckets.
_REGION_BYTES = 2**26
_ANCHORS_PER_GROUP = 128
# Distances are accumulated in tiles of about this many pairs so that they fit in the CPU cache.
_TILE_PAIRS = 2**16
# Factor by which the cumulative number of scanned rows grows with each pass of a wave.
_PASS_GROWTH = 8
# Quantization steps per feature for approximate distances, and how many features can be summed in 16 bits.
_ROUGH_STEPS, _ROUGH_FEATURES = 2**10 - 1, 2**5
# If more than this fraction of pairs passes the lower-bound filter, prune further by approximate distance.
_MEASURED_SHARE = 0.25
# Sentinel bit, larger than any approximate distance, that marks rows excluded from a side (hit or miss).
_FAR_DISTANCE = np.int32(2**30)


@dataclass(frozen=True)
class _NearestNeighbours:
    """Distances and row ids per side (hit, miss) and anchor, nearest first. Missing entries have infinite distance."""

    distance: np.ndarray
    row_id: np.ndarray

    @classmethod
    def none(cls, shape: tuple[int, int, int]) -> _NearestNeighbours:
        return cls(np.full(shape, np.inf, np.float32), np.zeros(shape, np.int64))

    def __add__(self, other: _NearestNeighbours) -> _NearestNeighbours:
        distance = np.concatenate([self.distance, other.distance], axis=2)
        row_id = np.concatenate([self.row_id, other.row_id], axis=2)
        top_k = np.lexsort((row_id, distance))[:, :, : self.distance.shape[2]]
        return _NearestNeighbours(
            np.take_along_axis(distance, top_k, 2), np.take_along_axis(row_id, top_k, 2)
        )


@dataclass(frozen=True)
class _NeighbourLinks:
    """Neighbours sorted by row id, each with its ``slot``. ``share`` is the signed weight of a neighbour per slot."""

    row_id: np.ndarray
    slot: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, nearest: _NearestNeighbours) -> _NeighbourLinks:
        is_valid = np.isfinite(nearest.distance)
        indices = np.flatnonzero(is_valid)[
            nearest.row_id[is_valid].argsort(kind="stable")
        ]
        weights = np.array([-1, 1])[:, None] / np.maximum(is_valid.sum(axis=2), 1)
        return cls(
            nearest.row_id.take(indices),
            (indices // is_valid.shape[2]).astype(np.int16),
            weights,
        )


@dataclass(frozen=True)
class _NeighbourCandidates:
    """Candidate neighbours. ``slot`` is the flat (side, anchor) index into a ``_NearestNeighbours`` of ``shape``."""

    shape: tuple[int, int, int]
    slot: np.ndarray
    distance: np.ndarray
    row_id: np.ndarray

    def __add__(self, other: _NeighbourCandidates) -> _NeighbourCandidates:
        pairs = (
            (self.slot, other.slot),
            (self.distance, other.distance),
            (self.row_id, other.row_id),
        )
        return _NeighbourCandidates(self.shape, *map(np.concatenate, pairs)).bounded()

    def bounded(self) -> _NeighbourCandidates:
        """Prune to the nearest candidates per slot once their number exceeds twice the output size."""
        return (
            self if len(self.slot) <= 2 * math.prod(self.shape) else self._ranked()[0]
        )

    def nearest(self) -> _NearestNeighbours:
        top_k, rank = self._ranked()
        nearest = _NearestNeighbours.none(self.shape)
        indices = top_k.slot.astype(int) * self.shape[2] + rank
        nearest.distance.put(indices, top_k.distance)
        nearest.row_id.put(indices, top_k.row_id)
        return nearest

    def _ranked(self) -> tuple[_NeighbourCandidates, np.ndarray]:
        # Non-negative floats sort like their bit patterns, so row ids are compared only for the few ties.
        keys = self.slot.astype(np.int64) << 32 | self.distance.view(np.int32)
        order = keys.argsort()
        is_duplicate = np.diff(keys[order], prepend=-1, append=-1) == 0
        tied = np.flatnonzero(is_duplicate[1:] | is_duplicate[:-1])
        order[tied] = order[tied][
            np.lexsort((self.row_id[order[tied]], keys[order[tied]]))
        ]
        rank = np.arange(len(order)) - self.slot[order].searchsorted(self.slot[order])
        top_k = order[rank < self.shape[2]]
        rank = rank[rank < self.shape[2]]
        return (
            _NeighbourCandidates(
                self.shape, self.slot[top_k], self.distance[top_k], self.row_id[top_k]
            ),
            rank,
        )


@dataclass(frozen=True)
class _DistanceLowerBound:
    """A lower bound on anchor-to-row distances, computed as the matrix product of ``factors`` and ``terms``.

    Each feature has two ``pivots``, and each anchor uses the one on its side of ``middle``. The row-anchor
    difference times the sign of the row's offset from that pivot equals the absolute difference, or is
    smaller if the row lies between the anchor and the pivot.
    """

    points: np.ndarray
    middle: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> _DistanceLowerBound:
        centroid = points.mean(axis=0)
        masks = points <= centroid, points > centroid
        means = [
            (points * mask).sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
            for mask in masks
        ]
        return cls(points, centroid, np.concatenate(means, dtype=np.float32))

    @cached_property
    def factors(self) -> np.ndarray:
        """Coefficients with one row per anchor. The last column subtracts a margin larger than any rounding error."""
        pivot_mask = np.hstack([self.points <= self.middle, self.points > self.middle])
        margin = np.full((len(pivot_mask), 1), -1e-6 * (len(self.middle) + 1) ** 2)
        return np.hstack(
            [pivot_mask, pivot_mask * (self.pivots - np.tile(self.points, 2)), margin],
            dtype=np.float32,
        )

    def terms(self, values: np.ndarray) -> np.ndarray:
        offsets = np.tile(values, 2) - self.pivots
        signs = (offsets > 0).view(np.int8) - (offsets < 0).view(np.int8)
        return np.hstack(
            [np.abs(offsets), signs, np.ones((len(values), 1))], dtype=np.float32
        )


@dataclass(frozen=True)
class _Buckets:
    """Bucket layout: a tree whose leaves are the regions, and the number of buckets per region."""

    regions: Trees
    counts: np.ndarray
    seed: int

    def of(self, block: Block) -> np.ndarray:
        (region,) = self.regions.leaves(block.x)
        bucket_offset = (uniform(block.row_id, self.seed) * self.counts[region]).astype(
            int
        )
        return (self.counts.cumsum() - self.counts)[region] + bucket_offset


def compute_relief_weights(
    rows: Rows, neighbours: int = 100, precision: float = 0.02, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Compute the ReliefF weight of each feature.

    ``precision`` is the target standard error as a fraction of the largest absolute weight; 0 is exact.
    """
    summary = rows.summary()
    shift = np.append(summary.low[:-1], 0)
    spans = np.append((summary.high - summary.low)[:-1], 1)
    scale = np.where(spans, spans, 1)
    scaled_rows = rows.viewed(
        partial(Block.rescaled, shift=shift[:-1], scale=scale[:-1])
    )
    max_region_rows = max(
        BUCKET_ROWS, rows.count * ColumnSummary.size(rows.width) // _REGION_BYTES
    )
    regions = _build_region_tree(
        scaled_rows, summary.rescaled(shift, scale), max_region_rows
    )
    layout = _Buckets(
        regions,
        np.ceil(regions.rows * ~regions.is_split / BUCKET_ROWS).astype(int),
        seed + 1,
    )
    hit_within = math.sqrt(summary.squares[-1] / (rows.count - 1))
    num_waves = math.ceil(rows.count / WAVE_ROWS) if layout.counts.sum() > 1 else 0

    def local_contrasts(bucket: Block, anchors: Block) -> np.ndarray:
        contrasts = np.zeros(anchors.x.shape)
        for group in (
            slice(start, start + _ANCHORS_PER_GROUP)
            for start in range(0, len(anchors), _ANCHORS_PER_GROUP)
        ):
            contrasts[group] = _compute_bucket_contrasts(
                anchors.take(group), hit_within, neighbours, bucket
            )
        return contrasts

    def sample_anchors(wave: int, bucket: Block) -> Block:
        anchors = bucket.take(
            (uniform(bucket.row_id, seed) * num_waves).astype(int) == wave
        )
        return replace(anchors, state=local_contrasts(bucket, anchors))

    with scaled_rows.regrouped(layout.of, layout.counts.sum()).held() as buckets:
        weights = approx_weights = (
            buckets.total(
                lambda bucket: local_contrasts(bucket, bucket).sum(axis=0),
                8 * rows.width,
            )
            / rows.count
        )
        count, total, sum_squares = 0, np.zeros(rows.width), np.zeros(rows.width)
        for wave in range(num_waves):
            anchors = buckets.total(
                partial(sample_anchors, wave), 20 * WAVE_ROWS * (rows.width + 3)
            )
            links = _NeighbourLinks.of(
                _find_exact_neighbours(
                    buckets, rows.count, anchors, hit_within, neighbours
                )
            )
            deltas = (
                buckets.total(
                    partial(_compute_block_contrasts, anchors, links), anchors.x.nbytes
                )
                - anchors.state
            )
            count += len(anchors)
            total += deltas.sum(axis=0)
            sum_squares += (deltas**2).sum(axis=0)
            weights = approx_weights + total / count
            variance = (sum_squares / count - (total / count) ** 2).max() * (
                1 / count - 1 / rows.count
            )
            if precision and variance <= (precision * np.abs(weights).max()) ** 2:
                break
    return np.round(weights, 12)


def _build_region_tree(rows: Rows, summary: ColumnSummary, max_rows: int) -> Trees:
    """Build a tree whose leaves hold at most ``max_rows`` rows or only identical points, in one pass per level."""
    tree, frontier = Trees.unsplit(np.zeros(1), np.array([summary.count])), {0: summary}
    while oversized := {
        node: stats
        for node, stats in frontier.items()
        if stats.count > max_rows and stats.squares[:-1].any()
    }:
        features = [stats.squares[:-1].argmax() for stats in oversized.values()]
        thresholds = [
            min(stats.mean[i], np.nextafter(stats.high[i], -np.inf))
            for stats, i in zip(oversized.values(), features)
        ]
        first_new = len(tree)
        tree = tree.split(
            np.array(list(oversized)), np.array(features), np.array(thresholds)
        )
        frontier = rows.totals(
            partial(_summarize_leaves, tree, first_new),
            2 * len(oversized) * ColumnSummary.size(rows.width),
        )
        tree.rows[list(frontier)] = [stats.count for stats in frontier.values()]
    return tree


def _summarize_leaves(
    tree: Trees, first: int, block: Block
) -> Iterator[tuple[int, ColumnSummary]]:
    return (
        (node, leaf_rows.summary())
        for node, leaf_rows in block.split_by(tree.leaves(block.x)[0])
        if node >= first
    )


def _find_exact_neighbours(
    rows: BlockSource, count: int, anchors: Block, hit_within: float, neighbours: int
) -> _NearestNeighbours:
    """Find the exact neighbours among ``count`` rows in a few passes over increasing fractions of the blocks.

    The neighbours found so far prune nearly all rows in the next pass. The remaining candidates are keyed
    by anchor group to distribute the merge across tasks.
    """
    anchors = replace(anchors, x=anchors.x.astype(np.float32), state=None)
    lower_bound = _DistanceLowerBound.of(anchors.x)

    def search_block(
        low: float, high: float, farthest: _NearestNeighbours, block: Block
    ) -> Iterator[tuple]:
        if not low <= uniform(block.row_id[:1], -2)[0] < high:
            return
        block = replace(block, x=block.x.astype(np.float32))
        terms = lower_bound.terms(block.x)
        for start in range(0, len(anchors), _ANCHORS_PER_GROUP):
            group = slice(start, start + _ANCHORS_PER_GROUP)
            bounds = _NearestNeighbours(
                farthest.distance[:, group], farthest.row_id[:, group]
            )
            search = (
                partial(
                    _find_closer_candidates,
                    bounds,
                    lower_bound.factors[group] @ terms.T,
                )
                if low
                else _find_block_neighbours
            )
            yield start, search(anchors.take(group), hit_within, neighbours, block)

    nearest = _NearestNeighbours.none((2, len(anchors), neighbours))
    fractions = [1.0]
    while fractions[0] * count >= _PASS_GROWTH * BUCKET_ROWS:
        fractions.insert(0, fractions[0] / _PASS_GROWTH)
    for low, high in pairwise([0.0, *fractions]):
        farthest = _NearestNeighbours(
            nearest.distance[:, :, -1], nearest.row_id[:, :, -1]
        )
        finalize = _NeighbourCandidates.nearest if low else unchanged
        group_results = rows.totals(
            partial(search_block, low, high, farthest),
            28 * nearest.distance.size,
            finalize,
        )
        pass_nearest = _NearestNeighbours.none(nearest.distance.shape)
        for start, result in group_results.items():
            group = slice(start, start + _ANCHORS_PER_GROUP)
            pass_nearest.distance[:, group], pass_nearest.row_id[:, group] = (
                result.distance,
                result.row_id,
            )
        nearest += pass_nearest
    return nearest


def _find_closer_candidates(
    farthest: _NearestNeighbours,
    least: np.ndarray,
    anchors: Block,
    hit_within: float,
    neighbours: int,
    block: Block,
) -> _NeighbourCandidates:
    """Find the rows in a block that rank ahead of the current ``farthest`` neighbour, per side and anchor.

    ``least`` is a lower bound on the distance of each (anchor, row) pair.
    """
    points, values = (np.asarray(source.x, np.float32) for source in (anchors, block))
    radius = farthest.distance.max(axis=0)[:, None]
    bounds = farthest.distance.ravel()
    is_candidate = least <= radius
    if np.count_nonzero(is_candidate) > _MEASURED_SHARE * is_candidate.size:
        # Quantization error is at most one step per feature, so no closer row can exceed this threshold.
        max_steps = radius.astype(float) * _ROUGH_STEPS * 1.001 + points.shape[1] + 1
        is_candidate &= _rough_distances(points, values) <= max_steps
    pair = np.flatnonzero(is_candidate)
    anchor = pair // len(block)
    row = pair - anchor * len(block)
    slot = anchor + len(anchors) * ~(
        np.abs(anchors.y.take(anchor) - block.y.take(row)) < hit_within
    )
    within_bound = np.flatnonzero(least.take(pair) <= bounds.take(slot))
    anchor = anchor.take(within_bound)
    row = row.take(within_bound)
    slot = slot.take(within_bound)
    distance = _pair_distances(points, values, anchor, row)
    row_id = block.row_id.take(row)
    bound = bounds.take(slot)
    is_closer = (distance < bound) | (
        (distance == bound) & (row_id < farthest.row_id.take(slot))
    )
    selected = np.flatnonzero(is_closer & (anchors.row_id.take(anchor) != row_id))
    shape = 2, len(anchors), neighbours
    return _NeighbourCandidates(
        shape, slot[selected].astype(np.int16), distance[selected], row_id[selected]
    ).bounded()


def _pair_distances(
    points: np.ndarray, values: np.ndarray, anchor: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the Manhattan distances of the given (anchor, row) pairs, summing in feature order."""
    distance = np.zeros(len(row), np.float32)
    tile_size = max(2 * _TILE_PAIRS // points.shape[1], _ANCHORS_PER_GROUP)
    for tile in (
        slice(start, start + tile_size) for start in range(0, len(row), tile_size)
    ):
        diffs = points.take(anchor[tile], axis=0)
        tile_distance = distance[tile]
        diffs -= values.take(row[tile], axis=0)
        for diff in np.abs(diffs, out=diffs).T:
            tile_distance += diff
    return distance


def _rough_distances(points: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Approximate all anchor-to-row Manhattan distances, in quantization steps. Inputs must lie in [0, 1]."""
    points, columns = (
        np.rint(matrix.T * _ROUGH_STEPS).astype(np.int16, order="C")
        for matrix in (points, values)
    )
    distance = np.zeros((points.shape[1], columns.shape[1]), np.int32)
    diff = np.empty(distance.shape, np.int16)
    for start in range(0, len(columns), _ROUGH_FEATURES):
        partial_sum = np.zeros_like(diff)
        features = slice(start, start + _ROUGH_FEATURES)
        for anchor_column, column in zip(points[features], columns[features]):
            partial_sum += np.abs(
                np.subtract(anchor_column[:, None], column, out=diff), out=diff
            )
        distance += partial_sum
    return distance


def _nearest_neighbour_mask(
    anchors: Block, hit_within: float, neighbours: int, bucket: Block
) -> np.ndarray:
    """Return a mask of the nearest neighbours, indexed by anchor, side and row.

    Exact distances are computed only for rows whose approximate distance is close to the k-th neighbour's.
    """
    points, values = (source.x.astype(np.float32) for source in (anchors, bucket))
    approx = _rough_distances(points, values)
    is_hit = np.abs(anchors.y[:, None] - bucket.y) < hit_within
    approx[anchors.row_id[:, None] == bucket.row_id] = _FAR_DISTANCE
    by_slot = np.stack(
        [approx | excluded * _FAR_DISTANCE for excluded in (~is_hit, is_hit)], axis=1
    ).reshape(-1, len(bucket))
    k = min(neighbours, len(bucket))
    cutoff = np.partition(by_slot, k - 1)[:, k - 1, None]
    # Quantization error is at most one step per feature, for both the row and the k-th neighbour.
    margin = 2 * points.shape[1] + 2 + cutoff // 500
    mask = by_slot < cutoff - margin
    slot, row = np.divmod(
        np.flatnonzero(
            ~mask & (by_slot <= np.minimum(cutoff + margin, _FAR_DISTANCE - 1))
        ),
        len(bucket),
    )
    row = row[
        (
            slot << 32 | _pair_distances(points, values, slot // 2, row).view(np.int32)
        ).argsort(kind="stable")
    ]
    in_top_k = (
        np.count_nonzero(mask, axis=1)[slot]
        + np.arange(len(slot))
        - slot.searchsorted(slot)
        < k
    )
    mask[slot[in_top_k], row[in_top_k]] = True
    return mask.reshape(len(anchors), 2, -1)


def _compute_bucket_contrasts(
    anchors: Block, hit_within: float, neighbours: int, bucket: Block
) -> np.ndarray:
    """Compute mean miss difference minus mean hit difference per anchor and feature, using neighbours in one bucket."""
    indices = np.flatnonzero(
        _nearest_neighbour_mask(anchors, hit_within, neighbours, bucket)
    )
    starts = indices.searchsorted(np.arange(2 * len(anchors) + 1) * len(bucket))
    row = indices - indices // len(bucket) * len(bucket)
    counts = np.diff(starts)
    weights = (np.tile([-1, 1], len(anchors)) / np.maximum(counts, 1)).repeat(counts)
    contrasts = np.zeros(anchors.x.shape)
    for contrast, point, (start, stop) in zip(
        contrasts, anchors.x, pairwise(starts[::2].tolist())
    ):
        diffs = bucket.x.take(row[start:stop], axis=0)
        diffs -= point
        np.dot(weights[start:stop], np.abs(diffs, out=diffs), out=contrast)
    return contrasts


def _find_block_neighbours(
    anchors: Block, hit_within: float, neighbours: int, block: Block
) -> _NearestNeighbours:
    columns = np.ascontiguousarray(block.x.T, np.float32)
    points = anchors.x.astype(np.float32)
    nearest = _NearestNeighbours.none((2, len(anchors), neighbours))
    k = min(neighbours, len(block))
    tile_size = max(_TILE_PAIRS // len(block), 1)
    for start in range(0, len(anchors), tile_size):
        tile = slice(start, start + tile_size)
        distance = np.where(
            anchors.row_id[tile, None] == block.row_id, np.float32(np.inf), 0
        )
        diff = np.empty_like(distance)
        for anchor_column, column in zip(points[tile].T, columns):
            distance += np.abs(
                np.subtract(anchor_column[:, None], column, out=diff), out=diff
            )
        is_hit = np.abs(anchors.y[tile, None] - block.y) < hit_within
        side_distances = np.where([is_hit, ~is_hit], distance, np.float32(np.inf))
        # Non-negative floats sort like their bit patterns, so a packed (distance, row index) key breaks ties.
        keys = side_distances.view(np.int32).astype(np.int64) << 32 | np.arange(
            len(block)
        )
        indices = np.sort(np.partition(keys, k - 1)[:, :, :k]) & 0xFFFFFFFF
        nearest.distance[:, tile, :k] = np.take_along_axis(
            side_distances, indices, axis=2
        )
        nearest.row_id[:, tile, :k] = block.row_id[indices]
    return nearest


def _compute_block_contrasts(
    anchors: Block, links: _NeighbourLinks, block: Block
) -> np.ndarray:
    """Compute the contribution of this block's neighbours to the miss-minus-hit contrast per anchor and feature."""
    ids, row = np.unique(block.row_id, return_index=True)
    starts = links.row_id.searchsorted(ids)
    counts = links.row_id.searchsorted(ids, "right") - starts
    link = np.arange(counts.sum()) + (starts - counts.cumsum() + counts).repeat(counts)
    row = row.repeat(counts)
    contrasts = np.zeros(anchors.x.shape)
    width = anchors.x.shape[1]
    tile_size = _TILE_PAIRS // width + 1
    for tile in (
        slice(start, start + tile_size) for start in range(0, len(link), tile_size)
    ):
        slot = links.slot[link[tile]].astype(int)
        anchor = slot % len(anchors)
        diffs = np.abs(block.x.take(row[tile], axis=0) - anchors.x.take(anchor, axis=0))
        diffs *= links.share.take(slot)[:, None]
        np.add.at(
            contrasts.reshape(-1),
            (anchor[:, None] * width + np.arange(width)).ravel(),
            diffs.ravel(),
        )
    return contrasts
