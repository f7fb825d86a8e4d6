"""Random forest regression. A fully grown decision tree is treated as a single-tree forest."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, get, greatest, least, lit

from winnowfit.catalog import DEFAULT_SEED
from winnowfit.errors import InvalidInput
from winnowfit.operators.blocks import HOLDOUT, Block
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.regressors.base import (
    Predictor,
    TableLearner,
    Trial,
    group_trial_indices,
    read_pickle,
    write_pickle,
)
from winnowfit.operators.rows import Rows, SparkRows
from winnowfit.operators.trees.crowns import ForestSpec, ForestVariant
from winnowfit.operators.trees.forests import (
    TreeBatch,
    predict_forests,
    predict_group,
    grow_tree_batches,
)
from winnowfit.operators.trees.nodes import TreeLimits
from winnowfit.sources.storage import Location


def _plan_forests(
    trials: Sequence[Trial], folds: Sequence[int]
) -> list[tuple[ForestSpec, list[int]]]:
    """Return the forests to fit, each with the indices of the trials that share it.

    Variants with fewer trees, a lower depth or a larger minimum split size are derived from the largest forest.
    """

    def get_fit_key(trial: Trial) -> tuple:
        param_names = ("bootstrap", "max_features", "min_samples_leaf")
        return trial.columns, *map(trial.params.get, param_names)

    plan = []
    for trial_indices in group_trial_indices(trials, get_fit_key):
        param_sets = [trials[index].params for index in trial_indices]
        variants = tuple(
            ForestVariant(params["n_estimators"], TreeLimits.of(params))
            for params in param_sets
        )
        max_depth = max(variant.limits.max_depth for variant in variants)
        forest = ForestSpec(
            columns=trials[trial_indices[0]].columns,
            trees=max(variant.trees for variant in variants),
            seed=DEFAULT_SEED,
            bootstrap=param_sets[0]["bootstrap"],
            max_features=param_sets[0]["max_features"],
            limits=TreeLimits(
                max_depth=max_depth, min_leaf=variants[0].limits.min_leaf
            ),
            readings=variants,
        )
        plan += [(replace(forest, held_out=fold), trial_indices) for fold in folds]
    return plan


def _max_bins(trials: Sequence[Trial]) -> int:
    max_bins, *conflicting_values = {trial.params["max_bins"] for trial in trials}
    if conflicting_values:
        raise InvalidInput(
            "trees and forests that are fitted together need the same max_bins"
        )
    return max_bins


def _map_to_trials(
    predictions_df: DataFrame, trial_indices: Sequence[Sequence[int]]
) -> DataFrame:
    trial_col = get(
        get(from_json(lit(json.dumps(trial_indices)), "array<array<int>>"), "forest"),
        "reading",
    )
    return predictions_df.select(
        trial_col.alias("trial"), "fold", "row_id", "y_true", "y_pred"
    )


class ForestLearner(TableLearner):
    """A forest learner that keeps subtrees on the executors and shuffles rows to them for prediction."""

    def predict_folds(
        self,
        train_rows: SparkRows,
        scoring_rows: SparkRows,
        trials: Sequence[Trial],
        folds: Sequence[int],
    ) -> DataFrame:
        forests, trial_indices = zip(*_plan_forests(trials, folds))
        tree_batches = (
            (batch, train_rows)
            for batch in grow_tree_batches(train_rows, forests, _max_bins(trials))
        )
        summary = train_rows.summary()
        # Clip predictions, since target quantization can push a mean slightly outside the target range.
        clipped_prediction = greatest(
            least("y_pred", lit(summary.high[-1])), lit(summary.low[-1])
        )
        return _map_to_trials(
            predict_forests(tree_batches, scoring_rows), trial_indices
        ).withColumn("y_pred", clipped_prediction)

    def store(self, rows: SparkRows, trial: Trial, model_dir: Location) -> None:
        ((forest, _),) = _plan_forests([trial], [HOLDOUT])
        for batch_index, batch in enumerate(
            grow_tree_batches(rows, [forest], _max_bins([trial]))
        ):
            (model_dir / f"trees-{batch_index}" / "subtrees").write_table(
                batch.subtrees(rows)
            )
            write_pickle(batch, model_dir / f"trees-{batch_index}" / "crowns.pickle")

    def stored_predictions(
        self, model_dir: Location, scoring_rows: SparkRows
    ) -> DataFrame:
        def load_tree_batches() -> Iterator[tuple[TreeBatch, DataFrame]]:
            for name in model_dir.names():
                yield read_pickle(model_dir / name / "crowns.pickle"), (
                    model_dir / name / "subtrees"
                ).read_table()

        return _map_to_trials(predict_forests(load_tree_batches(), scoring_rows), [[0]])

    def fit(
        self, rows: Rows, trials: Sequence[Trial], folds: Sequence[int]
    ) -> Predictor:
        """Return a predictor for a small group. Its trees are fitted lazily at prediction time."""
        if not isinstance(rows, GroupRows):
            return super().fit(rows, trials, folds)

        def predict(block: Block) -> np.ndarray:
            predictions = np.empty((len(trials), len(block)))
            for forest, trial_indices in _plan_forests(
                trials, [fold for fold in folds if fold in block.fold]
            ):
                row_indices = np.flatnonzero(block.fold == forest.held_out)
                predictions[np.ix_(trial_indices, row_indices)] = predict_group(
                    rows, forest, _max_bins(trials), block.take(row_indices)
                )
            return predictions.clip(rows.summary().low[-1], rows.summary().high[-1])

        return predict
