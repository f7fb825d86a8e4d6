"""Queries over the prediction and feature selection logs of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winnowfit.plans.prediction_log import (
    compare_algorithms,
    compute_error_quantiles,
    build_leaderboard,
    score_predictions,
    upsert_results,
)
from winnowfit.plans.selection_log import (
    export_documents,
    compute_method_agreement,
    get_most_selected_features,
)
from winnowfit.queries.common import SPLIT_METRICS_SCHEMA, with_output_schema, table
from winnowfit.session import make_output_path

_ATTEMPT_SCHEMA = (
    "run_id bigint, method string, set_name string, algo string, attempt int"
)


@with_output_schema(
    f"{_ATTEMPT_SCHEMA}, name string, n_tr bigint, n_te bigint, {SPLIT_METRICS_SCHEMA}"
)
def prediction_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight metrics for each model's latest attempt, and quarantine invalid rows."""
    return score_predictions(
        table(spark, data_dir, "prediction_log"), make_output_path(spark, "scores")
    )


@with_output_schema(f"{_ATTEMPT_SCHEMA}, finished_at timestamp, {SPLIT_METRICS_SCHEMA}")
def results_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results into one table, so that a completed rerun replaces the earlier result."""
    return upsert_results(
        table(spark, data_dir, "prediction_log"), make_output_path(spark, "results")
    )


@with_output_schema(
    "run_id bigint, place int, method string, set_name string, algo string, "
    "rmse_te double, r2_te double, rmse_tr double, n_models int"
)
def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top three models by test RMSE, along with their cross-validation RMSE."""
    return build_leaderboard(table(spark, data_dir, "prediction_log"))


@with_output_schema(
    "algo string, n_contests bigint, n_wins bigint, mean_place double, median_error_ratio double"
)
def algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare algorithm rankings on the same feature sets across all runs."""
    return compare_algorithms(table(spark, data_dir, "prediction_log"))


@with_output_schema(
    "algo string, split string, n bigint, max_error double, p50 double, p90 double, p99 double"
)
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each algorithm's absolute error across all runs."""
    return compute_error_quantiles(table(spark, data_dir, "prediction_log"))


@with_output_schema(
    "run_id bigint, document string, n_methods int, n_sets int, n_entries bigint"
)
def feature_sets_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's selected features as one JSON document, nested by method and set name."""
    return export_documents(
        table(spark, data_dir, "selection_log"), make_output_path(spark, "documents")
    )


@with_output_schema(
    "set_name string, method_a string, method_b string, n_runs bigint, "
    "mean_jaccard double, n_identical bigint, n_disjoint bigint"
)
def selector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each pair of selection methods at the same set size."""
    return compute_method_agreement(table(spark, data_dir, "selection_log"))


@with_output_schema(
    "dataset_id bigint, place int, feature string, n_sets bigint, n_methods int, share double"
)
def feature_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's ten most frequently selected features across runs and methods."""
    log_df = table(spark, data_dir, "selection_log")
    requests = table(spark, data_dir, "run_requests")
    return get_most_selected_features(log_df, requests)
