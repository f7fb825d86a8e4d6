"""Representative cluster centres computed with a few k-means iterations (Lloyd 1982)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

from winnowfit.operators.blocks import Block, hash64
from winnowfit.operators.rows import Rows

_KMEANS_ITERATIONS = 2
# Number of distances computed per tile, sized to fit in the CPU cache.
_TILE_CELLS = 2**17


@dataclass(frozen=True)
class _BottomKSample:
    """A mergeable sample of the ``count`` rows with the smallest row ID hashes."""

    count: int
    block: Block

    @classmethod
    def of(cls, count: int, block: Block) -> _BottomKSample:
        return cls(count, block.take(hash64(block.row_id).argsort()[:count]))

    def __add__(self, other: _BottomKSample) -> _BottomKSample:
        return _BottomKSample.of(self.count, self.block + other.block)


def compute_cluster_centres(rows: Rows, max_clusters: int) -> np.ndarray:
    """Cluster all rows and return up to ``max_clusters`` centroids, independent of partitioning."""
    mean = rows.summary().mean[:-1]
    size_bytes = 8 * max_clusters * (rows.width + 3)
    centred = rows.viewed(partial(Block.rescaled, shift=mean, scale=1))
    centres = centred.total(
        partial(_BottomKSample.of, max_clusters),
        size_bytes,
        lambda sample: np.unique(sample.block.x, axis=0),
    )
    for _ in range(_KMEANS_ITERATIONS):
        centres = centred.total(
            partial(_sum_by_nearest_centre, centres), size_bytes, _compute_centroids
        )
    return centres + mean


def _compute_centroids(totals: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    sums, counts = totals
    return sums[counts > 0] / counts[counts > 0, None]


def _sum_by_nearest_centre(
    centres: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    half_squared_norms = (centres**2).sum(axis=1) / 2
    # Penalize later centres slightly so that exact ties are broken by index rather than by rounding error.
    tie_breaker = np.linspace(
        0, 1e-9 * half_squared_norms.mean(), len(half_squared_norms)
    )

    def assign_clusters(tile: Block) -> np.ndarray:
        scores = tile.x @ centres.T
        scores -= half_squared_norms
        scores -= tie_breaker
        return scores.argmax(axis=1)

    cluster_ids = np.concatenate(
        list(map(assign_clusters, block.tiles(_TILE_CELLS // len(centres) + 1)))
    )
    sums = np.zeros_like(centres)
    np.add.at(sums, cluster_ids, block.x)
    return sums, np.bincount(cluster_ids, minlength=len(centres))
