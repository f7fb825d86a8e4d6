"""Streaming queries that process all available data in a table and return the output table they maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winnowfit.operators.linear_model import LinearModel
from winnowfit.queries.common import (
    METRICS_SCHEMA,
    NARROW_TABLES,
    WIDE_TABLES,
    with_output_schema,
    table_path,
    load_dataset,
    train_only,
)
from winnowfit.session import make_output_path
from winnowfit.streaming.logs import (
    FILE_LISTING_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    track_model_metrics,
    track_ready_sets,
)
from winnowfit.streaming.runner import read_stream
from winnowfit.streaming.scoring import (
    score_samples,
    load_or_fit_model,
    track_daily_error,
)
from winnowfit.streaming.training import track_feature_scores, track_ridge_model


@with_output_schema(
    "run_id bigint, method string, set_name string, algo string, attempt int, split string, "
    f"n bigint, n_bad bigint, {METRICS_SCHEMA}, last_written_at timestamp"
)
def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's metrics as prediction log records arrive."""
    predictions_df = read_stream(
        spark, table_path(data_dir, "prediction_log"), PREDICTION_LOG_SCHEMA
    )
    return track_model_metrics(predictions_df, make_output_path(spark, "model-metrics"))


@with_output_schema(
    "run_id bigint, stem string, train_at timestamp, test_at timestamp, ready_at timestamp"
)
def stream_feature_set_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each feature set as ready for training as soon as both its train and test files exist."""
    listings_df = read_stream(
        spark, table_path(data_dir, "output_files"), FILE_LISTING_SCHEMA
    )
    return track_ready_sets(listings_df, make_output_path(spark, "ready-sets"))


@with_output_schema(
    "feature string, n bigint, mean double, std double, f_score double, rank int"
)
def stream_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update scaling statistics and the F-test ranking as training rows arrive."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    samples_df = read_stream(
        spark, table_path(data_dir, NARROW_TABLES[0]), dataset.train.schema
    )
    return track_feature_scores(
        samples_df,
        dataset.features,
        dataset.target,
        make_output_path(spark, "feature-scores"),
    )


@with_output_schema("term string, weight double, n bigint")
def stream_ridge_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a ridge model on the wide table as rows arrive, without rereading earlier rows."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    samples_df = read_stream(
        spark, table_path(data_dir, WIDE_TABLES[0]), dataset.train.schema
    )
    return track_ridge_model(
        samples_df,
        dataset.features,
        dataset.target,
        make_output_path(spark, "ridge-model"),
    )


@with_output_schema("row_id bigint, status string, y_pred double, y_true double")
def stream_holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new sample exactly once with a saved scaler and ridge model."""
    dataset = load_dataset(spark, data_dir, NARROW_TABLES)
    output_dir = make_output_path(spark, "scoring")
    model = load_or_fit_model(
        spark, output_dir, lambda: LinearModel.fit(dataset, "RID", scale=True)
    )
    samples_df = read_stream(
        spark, table_path(data_dir, NARROW_TABLES[1]), dataset.test.schema
    )
    return score_samples(samples_df, model, dataset.target, output_dir)


@with_output_schema(
    "day date, n bigint, bias double, mae double, rmse double, r2 double"
)
def stream_daily_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a least-squares model's error by measurement date, including late-arriving samples."""
    dataset = load_dataset(spark, data_dir, NARROW_TABLES)
    output_dir = make_output_path(spark, "daily-error")
    model = load_or_fit_model(spark, output_dir, lambda: LinearModel.fit(dataset, "LR"))
    samples_df = read_stream(
        spark, table_path(data_dir, NARROW_TABLES[1]), dataset.test.schema
    )
    return track_daily_error(samples_df, model, dataset.target, output_dir)
