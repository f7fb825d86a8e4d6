"""Tests that tree training and prediction costs scale with node count and path length, not maximum depth."""

from dataclasses import replace

import numpy as np

from winnowfit.operators.trees.nodes import TreeLimits, Trees
from winnowfit.operators.trees.splits import TreeSample, SplitRule

ROWS, DEPTH = 1000, 60


def grow_chain_tree():
    """Grow a degenerate tree from one-hot features, so that every split isolates a single row."""
    codes = np.eye(DEPTH + 1, DEPTH, dtype=np.uint8)
    sample = TreeSample(
        np.zeros(DEPTH + 1, int),
        np.ones(DEPTH + 1),
        np.arange(DEPTH, -1, -1) ** 3,
        codes,
    )
    return (
        SplitRule(DEPTH, DEPTH, TreeLimits()).grow(
            sample, np.ones(1, np.uint64), np.zeros(1, int)
        ),
        sample,
    )


def test_adding_a_level_does_not_copy_upper_levels(monkeypatch):
    original_split = Trees.split
    copied_node_counts = []
    monkeypatch.setattr(
        Trees,
        "split",
        lambda self, *args: copied_node_counts.append(len(self))
        or original_split(self, *args),
    )
    tree, sample = grow_chain_tree()
    assert tree.depth.max() == DEPTH and sum(copied_node_counts) <= len(tree)
    assert np.array_equal(tree.predict(sample.codes)[0], sample.y)


def test_traversal_stops_early_for_rows_in_shallow_leaves():
    (tree, sample), lookup_counts = grow_chain_tree(), []

    class CountingArray(np.ndarray):
        def take(self, nodes):
            lookup_counts.append(nodes.size)
            return np.asarray(self).take(nodes)

    row_indices = np.append(np.zeros(ROWS, int), np.arange(DEPTH + 1))
    (y_pred,) = replace(tree, feature=tree.feature.view(CountingArray)).predict(
        sample.codes[row_indices]
    )
    assert np.array_equal(y_pred, sample.y[row_indices])
    assert sum(lookup_counts) < len(row_indices) * DEPTH / 3
