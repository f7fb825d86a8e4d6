"""Incremental training on streaming data, without reprocessing earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from winnowfit.errors import MIN_TRAINING_ROWS
from winnowfit.operators.blocks import matrix_to_lists, lists_to_matrix
from winnowfit.operators.moments import Moments, ColumnSummary, merge_statistics
from winnowfit.operators.profiling import rank_by_f_test, compute_feature_statistics
from winnowfit.operators.regressors.solvers import PenalisedSolver
from winnowfit.operators.rows import scan_rows, assemble_complete_vectors
from winnowfit.sources.frames import create_small_dataframe
from winnowfit.sources.storage import Location, VersionedFolder
from winnowfit.streaming.runner import publish_snapshot, run_stream

_WEIGHTS_SCHEMA = "term string, weight double, n bigint"


def track_feature_scores(
    samples_df: DataFrame,
    features: Sequence[str],
    target: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each feature's mean, standard deviation, F score and rank, with one state row per feature."""
    stats_df = compute_feature_statistics(
        assemble_complete_vectors(samples_df, features, target)
    )
    return publish_snapshot(
        stats_df, output_dir, interval, lambda df: rank_by_f_test(df, features)
    )


def track_ridge_model(
    samples_df: DataFrame,
    features: Sequence[str],
    target: str,
    output_dir: str,
    alpha: float = 1.0,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally fit and save a ridge model on all rows so far, and return its ``term, weight, n``.

    Each micro-batch's moments are merged into the saved moments, and the model is refitted from the result.
    The moments, model and batch ID are committed atomically, so a replayed batch is not counted twice.
    """
    spark = samples_df.sparkSession
    versions = VersionedFolder(spark, f"{output_dir}/model")

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        current = versions.current()
        last_batch_id, previous_moments = (
            _read_moments(current / "moments") if current else (-1, None)
        )
        if batch_id <= last_batch_id:
            return
        batch_moments = scan_rows(batch_df, features, target).fold_moments()
        if not batch_moments:
            return
        moments = merge_statistics(
            filter(None, [previous_moments, *batch_moments.values()])
        )
        count = moments.summary.count
        coefficients = (
            PenalisedSolver(moments).ridge(alpha) if count >= MIN_TRAINING_ROWS else []
        )
        weights = [
            (term, weight, count)
            for term, weight in zip([*features, "intercept"], coefficients)
        ]
        with versions.new_version() as version:
            _moments_to_dataframe(spark, moments, batch_id).write.parquet(
                (version / "moments").path
            )
            create_small_dataframe(spark, weights, _WEIGHTS_SCHEMA).write.parquet(
                (version / "weights").path
            )
        versions.drop_own_superseded()

    run_stream(spark, samples_df.writeStream.foreachBatch(refit), output_dir, interval)
    latest = versions.current()
    return (
        (latest / "weights").read_table(_WEIGHTS_SCHEMA)
        if latest
        else create_small_dataframe(spark, [], _WEIGHTS_SCHEMA)
    )


def _moments_to_dataframe(
    spark: SparkSession, moments: Moments, batch_id: int
) -> DataFrame:
    """Serialize ``moments`` as one row per column, holding its summary statistics and scatter matrix row."""
    summary = moments.summary
    num_columns = len(moments.scatter)
    constant_cols = {
        "batch": np.full(num_columns, batch_id),
        "count": np.full(num_columns, summary.count),
    }
    summary_cols = {"mean": summary.mean, "low": summary.low, "high": summary.high}
    scatter_cols = {
        "ordinal": np.arange(num_columns),
        "scatter": matrix_to_lists(moments.scatter),
    }
    return spark.createDataFrame(pa.table(constant_cols | summary_cols | scatter_cols))


def _read_moments(location: Location) -> tuple[int, Moments]:
    table = location.read_table().toArrow().sort_by("ordinal")
    scatter = lists_to_matrix(table["scatter"])
    summary_cols = (table[name].to_numpy() for name in ("mean", "low", "high"))
    summary = ColumnSummary(
        table["count"][0].as_py(), *summary_cols, np.diag(scatter), scatter[-1]
    )
    return table["batch"][0].as_py(), Moments(summary, scatter)
