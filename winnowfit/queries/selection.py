"""Queries that rank or select features, one query per method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from winnowfit.catalog import DEFAULT_SIZES
from winnowfit.functions.ranking import with_rank, with_smallest_size
from winnowfit.operators.profiling import rank_by_f_test, compute_feature_statistics
from winnowfit.operators.rows import open_rows, scan_rows, assemble_complete_vectors
from winnowfit.operators.selectors import SELECTORS, SelectionSettings
from winnowfit.operators.selectors.binned import compute_binned_mutual_information
from winnowfit.operators.selectors.boosted import compute_boosting_importances
from winnowfit.operators.selectors.boruta import DECISIONS, run_boruta
from winnowfit.operators.selectors.information import mutual_information
from winnowfit.operators.selectors.mrmr import select_mrmr_features
from winnowfit.operators.selectors.order import best_first, ranks
from winnowfit.operators.selectors.penalised import fit_regularization_path
from winnowfit.operators.selectors.relief import compute_relief_weights
from winnowfit.operators.trees.forests import compute_forest_importance
from winnowfit.plans.diagnostics import compute_ranking_stability
from winnowfit.plans.many_problems import select_for_every_label
from winnowfit.queries.common import (
    NARROW_TABLES,
    WIDE_TABLES,
    with_output_schema,
    train_only,
)
from winnowfit.sources.frames import create_small_dataframe, repartition_if_small
from winnowfit.sources.samples import Dataset

_NARROW_SETTINGS = SelectionSettings(sizes=(5, 10, 20))
_PENALISED_RANKING_SCHEMA = (
    "feature string, alpha double, weight double, rank int, min_k int"
)
_SELECTED_FEATURES_SCHEMA = "k int, pos int, feature string"


def _build_feature_ranking(
    dataset: Dataset, order: np.ndarray, **columns: Sequence
) -> DataFrame:
    """Return one row per feature with its ``rank`` in ``order`` and the given columns."""
    return dataset.spark.createDataFrame(
        pa.table({"feature": dataset.features, "rank": ranks(order)} | columns)
    )


@with_output_schema(
    "feature string, n bigint, r double, f_score double, rank int, min_k int"
)
def kbest_f_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wide-table features by F-test against the target, with the smallest top-k set containing each."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    statistics = compute_feature_statistics(
        assemble_complete_vectors(
            repartition_if_small(dataset.train), dataset.features, dataset.target
        )
    )
    return with_smallest_size(rank_by_f_test(statistics, dataset.features))


@with_output_schema("label string, rank int, feature string, f_score double, n bigint")
def all_targets_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100 wide-table features by F-test for each label in a single scan."""
    return select_for_every_label(train_only(spark, data_dir, WIDE_TABLES), size=100)


@with_output_schema(
    "feature string, full_rank int, best_rank int, worst_rank int, n_selected int"
)
def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each wide-table feature stays in the F-test top 100 when a fold is held out."""
    return compute_ranking_stability(train_only(spark, data_dir, WIDE_TABLES), size=100)


def _compute_penalised_ranking(
    dataset: Dataset, l1_ratio: float, scale: bool
) -> DataFrame:
    with open_rows(dataset) as rows:
        path = fit_regularization_path(rows, l1_ratio, scale)
    weights = path.weights[path.best]
    alpha = np.full(rows.width, path.alphas[path.best])
    return with_smallest_size(
        _build_feature_ranking(
            dataset, best_first(np.abs(weights)), alpha=alpha, weight=weights
        )
    )


@with_output_schema(_PENALISED_RANKING_SCHEMA)
def lasso_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank standardised wide-table features by absolute weight in a lasso with a cross-validated penalty."""
    return _compute_penalised_ranking(
        train_only(spark, data_dir, WIDE_TABLES), l1_ratio=1.0, scale=True
    )


@with_output_schema(_PENALISED_RANKING_SCHEMA)
def unscaled_lasso_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unscaled wide-table features by absolute weight in a cross-validated lasso."""
    return _compute_penalised_ranking(
        train_only(spark, data_dir, WIDE_TABLES), l1_ratio=1.0, scale=False
    )


@with_output_schema(_PENALISED_RANKING_SCHEMA)
def elasticnet_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank standardised wide-table features by absolute weight in a cross-validated elastic net."""
    return _compute_penalised_ranking(
        train_only(spark, data_dir, WIDE_TABLES), l1_ratio=0.5, scale=True
    )


_REGULARISATION_PATH_SCHEMA = "step int, alpha double, mean_mse double, min_mse double, max_mse double, l1_norm double"


@with_output_schema(_REGULARISATION_PATH_SCHEMA)
def lasso_cv_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso's validation error and L1 norm at each alpha, to assess the selected penalty."""
    with open_rows(train_only(spark, data_dir, NARROW_TABLES)) as rows:
        path = fit_regularization_path(rows, l1_ratio=1.0)
    steps = [
        (
            step,
            alpha,
            fold_mse.mean(),
            fold_mse.min(),
            fold_mse.max(),
            np.abs(weights).sum(),
        )
        for step, (alpha, fold_mse, weights) in enumerate(
            zip(path.alphas, path.fold_mse, path.weights)
        )
    ]
    return create_small_dataframe(spark, steps, _REGULARISATION_PATH_SCHEMA)


_MRMR_RANKING_SCHEMA = (
    "rank int, feature string, relevance double, redundancy double, score double"
)


@with_output_schema(f"{_MRMR_RANKING_SCHEMA}, min_k int")
def mrmr_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select wide-table features by minimum redundancy and maximum relevance (mRMR)."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    selected = select_mrmr_features(
        scan_rows(dataset.train, dataset.features, dataset.target), max(DEFAULT_SIZES)
    )
    rows = [
        (rank, dataset.features[index], *scores)
        for rank, (index, *scores) in enumerate(selected, start=1)
    ]
    return with_smallest_size(create_small_dataframe(spark, rows, _MRMR_RANKING_SCHEMA))


@with_output_schema("feature string, n bigint, mi double, rank int")
def mutual_information_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by nearest-neighbour mutual information, which also captures non-linear dependence."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    with open_rows(dataset) as rows:
        mi_scores = mutual_information(rows)
    return _build_feature_ranking(
        dataset, best_first(mi_scores), mi=mi_scores, n=[rows.count] * rows.width
    )


@with_output_schema("feature string, n_bins int, mi double, rank int, min_k int")
def binned_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wide-table features by mutual information with the target, using 16 equal-frequency bins."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    with open_rows(
        replace(dataset, train=repartition_if_small(dataset.train)), compressed=True
    ) as rows:
        score_rows = zip(
            range(rows.width),
            dataset.features,
            *compute_binned_mutual_information(rows),
        )
    scores_df = create_small_dataframe(
        spark, score_rows, "ordinal int, feature string, n_bins int, mi double"
    )
    return with_smallest_size(with_rank(scores_df, scores_df["mi"], absolute=1e-12))


@with_output_schema("feature string, weight double, rank int")
def relieff_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by ReliefF weight: how well they distinguish neighbours with different vs. similar targets."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    with open_rows(dataset, shuffled=True) as rows:
        weights = compute_relief_weights(rows)
    return _build_feature_ranking(dataset, best_first(weights), weight=weights)


@with_output_schema("feature string, importance double, rank int")
def random_forest_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance in a random forest of fully grown trees."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    with open_rows(dataset, shuffled=True) as rows:
        importance = compute_forest_importance(
            rows, range(rows.width), _NARROW_SETTINGS.forest_trees
        )
    return _build_feature_ranking(
        dataset, best_first(importance), importance=importance
    )


@with_output_schema(
    "feature string, n_splits int, gain double, rank int, gain_rank int"
)
def boosted_tree_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by split count and by split gain in leaf-wise boosted trees."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    with open_rows(dataset, shuffled=True) as rows:
        split_counts, gains = compute_boosting_importances(rows)
    gain_ranks = ranks(best_first(gains))
    return _build_feature_ranking(
        dataset,
        best_first(split_counts),
        n_splits=split_counts,
        gain=gains,
        gain_rank=gain_ranks,
    )


def _get_selected_features(dataset: Dataset, method: str) -> DataFrame:
    with open_rows(dataset, shuffled=True) as rows:
        feature_sets = SELECTORS[method](rows, _NARROW_SETTINGS)
    selected = [
        (k, pos, dataset.features[i])
        for k, indices in feature_sets.items()
        for pos, i in enumerate(indices, start=1)
    ]
    return create_small_dataframe(dataset.spark, selected, _SELECTED_FEATURES_SCHEMA)


@with_output_schema(_SELECTED_FEATURES_SCHEMA)
def rfe_svm_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select feature sets by recursive feature elimination, using linear SVR weights."""
    return _get_selected_features(train_only(spark, data_dir, NARROW_TABLES), "rfe_svm")


@with_output_schema(_SELECTED_FEATURES_SCHEMA)
def rfe_forest_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select feature sets by recursive feature elimination, using random forest importances."""
    return _get_selected_features(train_only(spark, data_dir, NARROW_TABLES), "rfe_rf")


@with_output_schema("feature string, decision string, rounds int, hits int, rank int")
def boruta_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Boruta to find all features that outperform shuffled shadow features significantly often."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    settings = _NARROW_SETTINGS
    with open_rows(dataset, shuffled=True) as rows:
        result = run_boruta(
            rows, settings.boruta_trees, settings.boruta_max_forests, settings.seed
        )
    decisions = [DECISIONS[decision] for decision in result.decision]
    return _build_feature_ranking(
        dataset,
        result.order(),
        decision=decisions,
        rounds=result.forests,
        hits=result.hits,
    )
