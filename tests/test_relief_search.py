"""Tests that ReliefF finds the same neighbours as an exhaustive search while computing few exact distances."""

import numpy as np
import pytest

from winnowfit.operators.blocks import Block
from winnowfit.operators.passes import TaskBlocks
from winnowfit.operators.selectors import relief


def make_block(num_rows, width, levels):
    rng = np.random.default_rng(width)
    x = rng.integers(0, levels + 1, (num_rows, width)) / levels
    x[:30], x[:, 0] = x[0], 0
    return Block(
        np.arange(num_rows) * 3, np.zeros(num_rows, int), rng.normal(size=num_rows), x
    )


@pytest.mark.parametrize(("width", "levels"), [(1, 1), (4, 2), (12, 1000), (150, 1000)])
@pytest.mark.parametrize(("hit_within", "neighbours"), [(1, 10), (0, 10), (0.05, 500)])
def test_bucket_contrasts_use_exact_neighbours(width, levels, hit_within, neighbours):
    rows = make_block(300, width, levels)
    links = relief._NeighbourLinks.of(
        relief._find_block_neighbours(rows, hit_within, neighbours, rows)
    )
    actual = relief._compute_bucket_contrasts(rows, hit_within, neighbours, rows)
    assert np.allclose(
        actual, relief._compute_block_contrasts(rows, links, rows), rtol=0, atol=1e-13
    )


@pytest.mark.parametrize(
    ("width", "levels", "share"), [(4, 2, 0.1), (12, 1000, 0.1), (150, 1000, 1)]
)
def test_search_finds_exact_neighbours_without_comparing_all_pairs(
    monkeypatch, width, levels, share
):
    rows = make_block(20_000, width, levels)
    distances = []
    original_distance_fn = relief._rough_distances
    anchors = rows.take(slice(20, 60))
    buckets = TaskBlocks(
        [rows.take(slice(start, start + 500)) for start in range(0, len(rows), 500)]
    )
    monkeypatch.setattr(
        relief,
        "_rough_distances",
        lambda *args: distances.append(original_distance_fn(*args)) or distances[-1],
    )
    actual = relief._find_exact_neighbours(buckets, len(rows), anchors, 1, 5)
    expected = relief._find_block_neighbours(anchors, 1, 5, rows)
    assert np.array_equal(actual.row_id, expected.row_id) and np.array_equal(
        actual.distance, expected.distance
    )
    assert sum(matrix.size for matrix in distances) < share * len(rows) * len(anchors)
