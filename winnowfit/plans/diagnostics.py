"""Diagnostics for benchmark reliability: data leakage, ranking stability and feature redundancy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, lit, posexplode, when

from winnowfit.catalog import DEFAULT_FOLDS
from winnowfit.errors import require_training_rows
from winnowfit.functions.metrics import bias, error_metrics
from winnowfit.functions.numeric import complete_rows, finite_or_null
from winnowfit.functions.text import name_at
from winnowfit.operators.blocks import HOLDOUT, matrix_to_lists
from winnowfit.operators.folds import hashed_fold
from winnowfit.operators.linear_model import LinearModel
from winnowfit.operators.moments import merge_training_folds
from winnowfit.operators.regressors import LINEAR_LEARNER, get_regressor
from winnowfit.operators.regressors.base import apply_predictor
from winnowfit.operators.regressors.linear import make_linear_predictor
from winnowfit.operators.rows import SparkRows, open_rows, scan_rows
from winnowfit.operators.selectors.order import most_correlated, ranks
from winnowfit.session import checkpoint, run_concurrently
from winnowfit.sources.frames import create_small_dataframe, union_all
from winnowfit.sources.samples import Dataset


def _out_of_fold_metrics(rows: SparkRows, models: np.ndarray) -> DataFrame:
    """Compute metrics per ``trial`` for the linear ``models[fold, trial]`` while the rows are still cached."""
    predictions_df = apply_predictor(
        rows, make_linear_predictor(models, range(rows.folds))
    )
    return checkpoint(predictions_df.groupBy("trial").agg(*error_metrics()))


def compare_scaling_modes(
    dataset: Dataset, algo: str, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return a linear algorithm's out-of-fold metrics per scaling ``mode``: unscaled (``none``), scaled
    before splitting into folds (``global``), and scaled using only the training folds (``per_fold``).
    """
    with open_rows(dataset, n_folds, moments_first=True) as rows:
        base_trial, per_fold_trial = (
            get_regressor(algo).trial(range(rows.width), {"scale_per_fold": per_fold})
            for per_fold in (False, True)
        )
        raw_models = LINEAR_LEARNER.models(
            rows, [base_trial, per_fold_trial], range(n_folds)
        )
        scaled_models = LINEAR_LEARNER.models(
            rows.standardized(), [base_trial], range(n_folds)
        )
        summary = rows.summary()
        scaled_models[:, :, :-1] /= summary.scale[:-1]
        scaled_models[:, :, -1] -= scaled_models[:, :, :-1] @ summary.mean[:-1]
        metrics_df = _out_of_fold_metrics(rows, np.hstack([raw_models, scaled_models]))
    return metrics_df.withColumn(
        "mode", name_at(["none", "per_fold", "global"], "trial")
    ).drop("trial")


def compare_nested_selection(
    dataset: Dataset, algo: str, sizes: Sequence[int], n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return a linear algorithm's out-of-fold metrics per size ``k`` and ``mode``: with the F-test run on
    ``all_rows``, which leaks the validation fold, or ``inside_fold``, which excludes it.
    """
    with open_rows(dataset, n_folds, moments_first=True) as rows:

        def fit_fold(fold: int) -> np.ndarray:
            summaries = (
                rows.summary(),
                merge_training_folds(rows.fold_summaries(), fold),
            )
            rankings = map(most_correlated, summaries)
            trials = [
                get_regressor(algo).trial(ranking[:size])
                for ranking in rankings
                for size in sizes
            ]
            return LINEAR_LEARNER.models(rows, trials, [fold])

        metrics_df = _out_of_fold_metrics(
            rows, np.vstack(run_concurrently(dataset.spark, fit_fold, range(n_folds)))
        )
    mode = when(col("trial") < len(sizes), "all_rows").otherwise("inside_fold")
    size = get(lit(list(sizes)), col("trial") % len(sizes))
    return metrics_df.withColumns({"mode": mode, "k": size}).drop("trial")


def compute_ranking_stability(
    dataset: Dataset, size: int, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return each feature's F-test rank on all rows and how it varies when one fold is held out."""
    rows = scan_rows(
        dataset.train, dataset.features, dataset.target, hashed_fold(n_folds), n_folds
    )
    fold_summaries = rows.fold_summaries()
    require_training_rows(rows.count)

    def rank_excluding_fold(held_out: int) -> np.ndarray:
        return ranks(most_correlated(merge_training_folds(fold_summaries, held_out)))

    fold_ranks = np.array([rank_excluding_fold(fold) for fold in range(n_folds)])
    columns = (
        rank_excluding_fold(HOLDOUT),
        fold_ranks.min(axis=0),
        fold_ranks.max(axis=0),
        (fold_ranks <= size).sum(axis=0),
    )
    schema = (
        "feature string, full_rank int, best_rank int, worst_rank int, n_selected int"
    )
    return create_small_dataframe(
        dataset.spark, zip(dataset.features, *columns), schema
    )


def compute_pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature_a, feature_b, r, n`` for each feature pair, using rows that are complete in all features.

    The whole matrix comes from one pass of cross-products, so no self-join is needed.
    """
    moments = scan_rows(df, features, features[0]).fold_moments().get(0)
    matrix = (
        moments.feature_correlations()
        if moments
        else np.full((len(features),) * 2, np.nan)
    )
    matrix_table = pa.table(
        {"a": np.arange(len(features), dtype=np.int32), "line": matrix_to_lists(matrix)}
    )
    return (
        df.sparkSession.createDataFrame(matrix_table)
        .select("a", posexplode("line").alias("b", "r"))
        .filter(col("a") < col("b"))
        .select(
            name_at(features, "a").alias("feature_a"),
            name_at(features, "b").alias("feature_b"),
            finite_or_null("r").alias("r"),
            lit(moments.summary.count if moments else 0).cast("long").alias("n"),
        )
    )


def compute_error_by_group(dataset: Dataset, algo: str, group_col: str) -> DataFrame:
    """Return a linear algorithm's held-out metrics and ``bias``, grouped by ``group_col``.

    ``n_train`` counts the group's training rows. Both tables are unioned into one aggregation, which
    avoids a join on the skewed key and treats nulls as a group like any other.
    """
    predictions_df = LinearModel.fit(dataset, algo).scored(dataset.test, dataset.target)
    train_df = complete_rows(dataset.train, [*dataset.features, dataset.target])
    combined_df = union_all(
        [
            predictions_df.select(group_col, "y_true", "y_pred"),
            train_df.select(group_col),
        ]
    )
    n_train = count_if(col("y_true").isNull()).alias("n_train")
    return (
        combined_df.groupBy(group_col)
        .agg(n_train, bias(), *error_metrics())
        .filter(col("n") > 0)
    )
