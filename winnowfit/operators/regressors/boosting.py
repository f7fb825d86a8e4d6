"""Gradient boosting and AdaBoost.R2 with histogram-based trees.

Trees are fitted sequentially, with one pass over the data per tree level.

Ensembles for all folds and learning rates share the same passes, and a smaller ensemble is a
prefix of a larger one, so a full grid needs no more passes than its largest ensemble.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np

from winnowfit.catalog import Params
from winnowfit.operators.blocks import Block, poisson, uniform
from winnowfit.operators.regressors.base import IterativeLearner, Predictor
from winnowfit.operators.rows import Rows
from winnowfit.operators.state import KEPT_ROWS
from winnowfit.operators.trees.binning import Quantizer
from winnowfit.operators.trees.histograms import (
    HistogramGrower,
    bounded_limits,
    create_quantized_state,
)
from winnowfit.operators.trees.nodes import Trees, narrowed

# AdaBoost sample weights are integers scaled to approximately this mean.
_MEAN_WEIGHT = 2**10


@dataclass(frozen=True)
class BoostedEnsembles:
    """Boosting stages, each with one tree per learning rate and fold, in the quantized units of ``coding``."""

    coding: Quantizer
    rates: Sequence[float]
    folds: Sequence[int]
    stages: list[Trees] = field(default_factory=list)

    @property
    def fold_of_tree(self) -> np.ndarray:
        return np.tile(self.folds, len(self.rates))

    @property
    def rate_of_tree(self) -> np.ndarray:
        return np.repeat(self.rates, len(self.folds))

    def trees_for(self, block: Block) -> np.ndarray:
        """Return the out-of-fold tree's index within a stage, for each learning rate and row."""
        return np.arange(len(self.rates))[:, None] * len(
            self.folds
        ) + block.predicted_by(self.folds)

    def values(self, block: Block) -> np.ndarray:
        """Return out-of-fold tree predictions of shape (learning rates, stages, rows)."""
        binned_features = self.coding.codes(block.x)
        tree_indices = self.trees_for(block)
        return np.stack(
            [stage.predict(binned_features, tree_indices) for stage in self.stages],
            axis=1,
        )


def _get_shared_fit_params(variants: Sequence[Params]) -> tuple[Params, list[float]]:
    """Return the parameters of the largest ensemble and the distinct learning rates."""
    learning_rates = sorted({params["learning_rate"] for params in variants})
    return max(variants, key=lambda params: params["n_estimators"]), learning_rates


def _update_residuals(stage: Trees, block: Block) -> np.ndarray:
    return (block.state.T - stage.predict(block.x)).T


def fit_gradient_boosting(
    rows: Rows, params: Params, learning_rates: Sequence[float], folds: Sequence[int]
) -> BoostedEnsembles:
    """Fit gradient-boosted trees. Stage 0 is the mean; later stages add mean leaf residuals with shrinkage."""
    ensembles = BoostedEnsembles(
        Quantizer.fit(rows, params["max_bins"]), learning_rates, folds
    )
    limits = bounded_limits(params)
    tree_folds = ensembles.fold_of_tree
    tree_rates = ensembles.rate_of_tree

    def init_residuals(block: Block) -> np.ndarray:
        return block.y[:, None].repeat(len(tree_folds), axis=1)

    def count_and_sum_targets(block: Block) -> tuple[np.ndarray, np.ndarray]:
        train_mask = block.fitted_by(tree_folds)
        return train_mask.sum(axis=1), train_mask @ block.y

    def get_weights_and_residuals(
        block: Block, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return block.fitted_by(tree_folds), block.state.T

    grower = HistogramGrower(ensembles.coding, limits, params.get("leaf_penalty", 0.0))
    with create_quantized_state(
        rows.viewed(ensembles.coding.coded), limits, init_residuals
    ) as residuals:
        counts, sums = residuals.rows.total(count_and_sum_targets, 16 * len(tree_folds))
        ensembles.stages.append(
            Trees.unsplit(np.rint(sums / np.maximum(counts, 1)), counts)
        )
        for _ in range(params["n_estimators"]):
            residuals.update(partial(_update_residuals, ensembles.stages[-1]))
            trees = grower.grow(
                residuals.rows, len(tree_folds), get_weights_and_residuals
            )
            ensembles.stages.append(
                replace(trees, value=np.rint(tree_rates[trees.tree] * trees.value))
            )
            if not trees.is_split.any():
                break
    return ensembles


class GradientBoostingLearner(IterativeLearner):
    separate_by = (
        "max_depth",
        "leaf_penalty",
        "max_leaf_nodes",
        "min_samples_leaf",
        "max_bins",
    )

    def fit_variants(
        self, rows: Rows, variants: Sequence[Params], folds: Sequence[int]
    ) -> Predictor:
        ensembles = fit_gradient_boosting(
            rows, *_get_shared_fit_params(variants), folds
        )
        variant_specs = [
            (ensembles.rates.index(params["learning_rate"]), params["n_estimators"])
            for params in variants
        ]

        def predict(block: Block) -> np.ndarray:
            values = ensembles.values(block)
            sums = [
                values[rate_index, : n_estimators + 1].sum(axis=0)
                for rate_index, n_estimators in variant_specs
            ]
            return ensembles.coding.from_units(np.stack(sums))

        return predict


def _absolute_errors(stage: Trees, block: Block) -> np.ndarray:
    return np.abs(stage.predict(block.x) - block.y) * (block.state.T > 0)


@dataclass(frozen=True)
class _ErrorTotals:
    """Total sample weight, weighted absolute error and maximum error for each tree."""

    weight: np.ndarray
    error: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, stage: Trees, block: Block) -> _ErrorTotals:
        weights = block.state.T
        errors = _absolute_errors(stage, block)
        return cls(
            weights.sum(axis=1),
            (weights * errors).sum(axis=1),
            errors.max(axis=1, initial=1),
        )

    def __add__(self, other: _ErrorTotals) -> _ErrorTotals:
        max_error = np.maximum(self.largest, other.largest)
        return _ErrorTotals(
            self.weight + other.weight, self.error + other.error, max_error
        )


def _update_sample_weights(
    stage: Trees, slope: np.ndarray, offset: np.ndarray, block: Block
) -> np.ndarray:
    weights = block.state.T
    factor = np.exp(slope[:, None] * _absolute_errors(stage, block) + offset[:, None])
    return np.maximum(np.rint(weights * factor), weights > 0).T


def _bootstrap_block(stage: int, block: Block) -> Block:
    """Draw a weighted Poisson bootstrap sample for ``stage``, replacing sample weights with draw counts."""
    quantiles = uniform(block.row_id, stage)
    draw_counts = [
        narrowed(poisson(quantiles, weights / _MEAN_WEIGHT))
        for weights in block.state.T
    ]
    return replace(block, state=np.stack(draw_counts).T)


def _get_weighted_targets(
    block: Block, predicted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return block.state.T, block.state.T * block.y


def fit_adaboost(
    rows: Rows, params: Params, learning_rates: Sequence[float], folds: Sequence[int]
) -> tuple[BoostedEnsembles, np.ndarray]:
    """Return the fitted ensembles and estimator weights per stage and tree. Weights are 0 after early stopping."""
    ensembles = BoostedEnsembles(
        Quantizer.fit(rows, params["max_bins"]), learning_rates, folds
    )
    limits = bounded_limits(params)
    grower = HistogramGrower(ensembles.coding, limits)
    tree_folds = ensembles.fold_of_tree
    is_active = np.ones(len(tree_folds), dtype=bool)
    estimator_weights = []

    def init_sample_weights(block: Block) -> np.ndarray:
        return block.fitted_by(tree_folds).T * float(_MEAN_WEIGHT)

    with create_quantized_state(
        rows.viewed(ensembles.coding.coded), limits, init_sample_weights
    ) as sample_weights:
        for stage_index in range(params["n_estimators"]):
            bootstrap_rows = sample_weights.rows.viewed(
                partial(_bootstrap_block, stage_index)
            )
            with bootstrap_rows.held() if rows.count >= KEPT_ROWS else nullcontext():
                trees = grower.grow(
                    bootstrap_rows, len(tree_folds), _get_weighted_targets
                )
            stage = replace(trees, value=np.rint(trees.value))
            totals = sample_weights.rows.total(
                partial(_ErrorTotals.of, stage), 24 * len(tree_folds)
            )
            loss = (totals.error / (totals.weight * totals.largest)).clip(1e-12, 0.5)
            ensembles.stages.append(stage)
            estimator_weights.append(
                is_active * ensembles.rate_of_tree * np.log((1 - loss) / loss)
            )
            is_active &= (totals.error > 0) & (loss < 0.5)
            if not is_active.any():
                break
            log_normalizer = (
                np.log(_MEAN_WEIGHT * rows.count / totals.weight)
                - estimator_weights[-1] * loss
            )
            sample_weights.update(
                partial(
                    _update_sample_weights,
                    stage,
                    estimator_weights[-1] / totals.largest,
                    log_normalizer,
                )
            )
    return ensembles, np.array(estimator_weights)


class AdaBoostLearner(IterativeLearner):
    """AdaBoost.R2 with linear loss (Drucker 1997)."""

    separate_by = ("max_depth", "max_bins")

    def fit_variants(
        self, rows: Rows, variants: Sequence[Params], folds: Sequence[int]
    ) -> Predictor:
        ensembles, estimator_weights = fit_adaboost(
            rows, *_get_shared_fit_params(variants), folds
        )
        variant_specs = [
            (ensembles.rates.index(params["learning_rate"]), params["n_estimators"])
            for params in variants
        ]
        y_min = rows.summary().low[-1]
        y_max = rows.summary().high[-1]

        def predict(block: Block) -> np.ndarray:
            values = ensembles.values(block)
            tree_indices = ensembles.trees_for(block)
            medians = [
                _weighted_median(
                    values[rate_index, :stop],
                    estimator_weights[:stop, tree_indices[rate_index]],
                )
                for rate_index, stop in variant_specs
            ]
            return ensembles.coding.from_units(np.stack(medians)).clip(y_min, y_max)

        return predict


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted median of each column, or its first value if all its weights are zero."""
    order = values.argsort(axis=0)
    cumulative_weights = np.take_along_axis(weights, order, axis=0).cumsum(axis=0)
    column_indices = np.arange(values.shape[1])
    median_indices = order[
        (cumulative_weights >= cumulative_weights[-1] / 2).argmax(axis=0),
        column_indices,
    ]
    return values[median_indices * (cumulative_weights[-1] > 0), column_indices]
