"""A depth-limited decision tree with squared or absolute error, used for hyperparameter tuning.

Only the criterion and minimum leaf size affect split selection. All other limits are applied by
pruning the deepest tree, so a 162-point grid needs only six fits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np

from winnowfit.catalog import Params
from winnowfit.operators.blocks import Block
from winnowfit.operators.passes import BlockSource
from winnowfit.operators.regressors.base import IterativeLearner, Predictor
from winnowfit.operators.rows import Rows
from winnowfit.operators.trees.binning import Quantizer, compute_value_ranges
from winnowfit.operators.trees.histograms import (
    HistogramGrower,
    bounded_limits,
    create_quantized_state,
)
from winnowfit.operators.trees.nodes import TreeLimits, Trees

_TARGET_LEVELS = 256
# Number of node histograms merged under one aggregation key.
_NODES_PER_CHUNK = 256


class BoundedTreeLearner(IterativeLearner):
    separate_by = ("criterion", "min_samples_leaf", "max_bins")

    def fit_variants(
        self, rows: Rows, variants: Sequence[Params], folds: Sequence[int]
    ) -> Predictor:
        variant_limits = [bounded_limits(params) for params in variants]
        max_depth = max(limits.max_depth for limits in variant_limits)
        fit_limits = bounded_limits(
            {"max_depth": max_depth, "min_samples_leaf": variant_limits[0].min_leaf}
        )
        coding = Quantizer.fit(rows, variants[0]["max_bins"])
        use_median = variants[0].get("criterion") == "absolute_error"
        unpruned_trees = (_fit_median_trees if use_median else _fit_mean_trees)(
            rows, coding, fit_limits, folds
        )
        pruned_trees = [unpruned_trees.pruned(limits) for limits in variant_limits]
        y_min = rows.summary().low[-1]
        y_max = rows.summary().high[-1]

        def predict(block: Block) -> np.ndarray:
            binned_features = coding.codes(block.x)
            tree_indices = block.predicted_by(folds)
            return np.clip(
                [
                    trees.predict(binned_features, tree_indices)
                    for trees in pruned_trees
                ],
                y_min,
                y_max,
            )

        return predict


def _empty_state(block: Block) -> np.ndarray:
    return np.empty((len(block), 0))


def _fit_mean_trees(
    rows: Rows, coding: Quantizer, limits: TreeLimits, folds: Sequence[int]
) -> Trees:
    with create_quantized_state(
        rows.viewed(coding.coded), limits, _empty_state
    ) as state:
        grower = HistogramGrower(coding, limits)
        trees = grower.grow(
            state.rows, len(folds), lambda block, _: (block.fitted_by(folds), block.y)
        )
    return replace(trees, value=coding.from_units(trees.value))


def _fit_median_trees(
    rows: Rows, coding: Quantizer, limits: TreeLimits, folds: Sequence[int]
) -> Trees:
    """Fit trees that split on the gradient of the absolute error and predict leaf medians.

    The exact criterion would need the target distribution per node, feature and bin. The gradient
    is one sign per row (Friedman 2001), so it needs only a per-node histogram of target quantile bins.
    """
    (target_ranges,) = compute_value_ranges(rows, [rows.width], _TARGET_LEVELS)
    target_bins = target_ranges.in_bins(_TARGET_LEVELS)
    median_indices = target_ranges.count.cumsum().searchsorted(
        target_bins.count.cumsum() - target_bins.count / 2
    )
    edges = target_bins.edges
    levels = (
        target_ranges.low[median_indices] + target_ranges.high[median_indices]
    ) / 2

    def quantize_block(block: Block) -> Block:
        return replace(
            block, x=coding.codes(block.x), y=edges.searchsorted(block.y).astype(float)
        )

    def get_weights_and_signs(
        block: Block, medians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return block.fitted_by(folds), np.sign(block.y - medians)

    grower = HistogramGrower(coding, limits)
    trees = Trees.unsplit(*np.zeros((2, len(folds))))
    with create_quantized_state(
        rows.viewed(quantize_block), limits, _empty_state
    ) as state:
        errors = _update_node_medians(state.rows, trees, 0, levels, folds)
        for depth in range(limits.max_depth):
            trees, _ = grower.split_leaves(
                state.rows,
                trees,
                np.flatnonzero(trees.depth == depth),
                get_weights_and_signs,
            )
            if len(trees) == len(errors):
                break
            errors = np.append(
                errors,
                _update_node_medians(state.rows, trees, len(errors), levels, folds),
            )
    left_children = trees.left[trees.is_split]
    trees.gain[trees.is_split] = (
        errors[trees.is_split] - errors[left_children] - errors[left_children + 1]
    )
    return replace(trees, value=np.interp(trees.value, np.arange(len(levels)), levels))


def _update_node_medians(
    rows: BlockSource,
    trees: Trees,
    start_node: int,
    levels: np.ndarray,
    folds: Sequence[int],
) -> np.ndarray:
    """Set the row count and median bin of nodes from ``start_node`` onwards, and return their absolute errors."""
    total_bins = (len(trees) - start_node) * len(levels)

    def build_target_histograms(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        node_offsets = trees.leaves(block.x) - start_node
        bin_indices = (node_offsets * len(levels) + block.y.astype(int))[
            block.fitted_by(folds) & (node_offsets >= 0)
        ]
        counts = np.bincount(bin_indices, minlength=total_bins).reshape(-1, len(levels))
        return enumerate(
            np.split(counts, range(_NODES_PER_CHUNK, len(counts), _NODES_PER_CHUNK))
        )

    stats_by_chunk = rows.totals(
        build_target_histograms, 8 * total_bins, partial(_compute_median_stats, levels)
    )
    trees.rows[start_node:], trees.value[start_node:], errors = np.hstack(
        list(stats_by_chunk.values())
    )
    return errors


def _compute_median_stats(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Reduce each node's histogram to its row count, median bin and absolute error. Only these are collected."""
    count_balance = 2 * counts.cumsum(axis=1) - counts.sum(axis=1, keepdims=True)
    lower_median = (count_balance >= 0).argmax(axis=1)
    upper_median = (count_balance > 0).argmax(axis=1)
    errors = (counts * np.abs(levels - levels[lower_median, None])).sum(axis=1)
    return np.stack([counts.sum(axis=1), (lower_median + upper_median) / 2, errors])
