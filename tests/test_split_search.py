"""Test that the optimised forest split search builds the same trees as an exhaustive search."""

import numpy as np
import pytest

from winnowfit.operators.trees import splits
from winnowfit.operators.trees.nodes import TreeLimits


def make_sample(n_rows, n_bins, max_weight):
    """Build a sample with duplicate and near-duplicate columns, duplicate rows and one target outlier."""
    rng = np.random.default_rng(n_rows)
    codes = rng.integers(0, n_bins, (n_rows, 12)).astype(np.uint8)
    codes[:, 1], codes[3:, 2], codes[:40] = codes[:, 0], codes[3:, 0], codes[0]
    y = np.rint(2**16 * (codes[:, 0] / n_bins + rng.normal(size=n_rows)))
    y[:20], y[-1] = 5, 2**23
    return splits.TreeSample(
        np.zeros(n_rows, int), rng.integers(1, max_weight + 1, n_rows), y, codes
    )


@pytest.mark.parametrize(("bins", "largest_weight"), [(3, 1), (64, 4), (256, 100)])
@pytest.mark.parametrize(("drawn", "min_leaf"), [(12, 1), (4, 1), (12, 3)])
def test_trees_match_exhaustive_split_search(
    monkeypatch, bins, largest_weight, drawn, min_leaf
):
    sample = make_sample(1500, bins, largest_weight)
    trees = []
    for cells_per_group in (64, 2**15):
        monkeypatch.setattr(splits, "_GROUP_CELLS", cells_per_group)
        rule = splits.SplitRule(12, drawn, TreeLimits(min_leaf=min_leaf))
        trees.append(
            vars(rule.grow(sample, np.array([7], np.uint64), np.zeros(1, int))).values()
        )
    assert all(map(np.array_equal, *trees))


def test_few_features_per_node_need_exact_scoring():
    sample = make_sample(5000, 64, 4)
    sizes = np.full(50, 100)
    level = splits._TreeLevel(
        sample.codes[:, 2:].copy(),
        np.arange(5000),
        sizes,
        sample.weight,
        sample.y.astype(int),
    )
    n_candidates = level._contenders(
        np.arange(50), np.arange(10)[:, None].repeat(50, axis=1), 1
    ).sum(axis=1)
    assert n_candidates.min() == 1 and n_candidates.mean() < 1.5


def test_histograms_are_exact_for_large_targets_and_empty_nodes():
    sample = make_sample(3000, 2, 12)
    sizes = np.array([0, 2969, 0, 31, 0])
    y = sample.y.astype(int) + 2**42
    node_ids = np.arange(5).repeat(sizes)
    actual = splits.compute_node_histograms(
        sample.codes, sizes, np.array([[0, 4, 0, 7, 0]]), sample.weight, y, 2
    )
    for sums, values in zip(actual, (1, sample.weight, sample.weight * y), strict=True):
        expected = np.zeros((5, 2), int)
        np.add.at(
            expected,
            (node_ids, np.where(node_ids == 1, sample.codes[:, 4], sample.codes[:, 7])),
            values,
        )
        assert np.array_equal(sums[0], expected)
