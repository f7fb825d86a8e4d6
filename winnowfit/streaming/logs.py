"""Streaming aggregations over the logs of running benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from winnowfit.functions.metrics import error_metrics, is_scorable
from winnowfit.plans.prediction_log import ATTEMPT_KEYS, PREDICTION_KEYS
from winnowfit.plans.requests import set_files
from winnowfit.sources.uploads import ROLES
from winnowfit.streaming.runner import upsert_changes

PREDICTION_LOG_SCHEMA = (
    "run_id bigint, method string, set_name string, algo string, attempt int, split string, "
    "row_no bigint, y_true double, y_pred double, written_at timestamp"
)
FILE_LISTING_SCHEMA = (
    "run_id bigint, path string, size_bytes bigint, modified_at timestamp"
)


def track_model_metrics(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain a table of metrics per attempt and split.

    Redelivered log records are deduplicated no matter how late they arrive, so the state store retains
    every key seen. State is partitioned by the full deduplication key, which avoids skew from large runs.
    """
    keys = [*ATTEMPT_KEYS, "split"]
    metrics_df = (
        lines.dropDuplicates(PREDICTION_KEYS)
        .groupBy(*keys)
        .agg(
            count_if(~is_scorable()).alias("n_bad"),
            F.max("written_at").alias("last_written_at"),
            *error_metrics(),
        )
    )
    return upsert_changes(metrics_df, keys, output_dir, interval)


def track_ready_sets(
    listings: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain a table of the feature sets whose train and test files have both arrived.

    Files are paired with an aggregation. Unlike a stream-stream join, it keeps one state row per set,
    and a duplicate or late listing updates the existing pair instead of duplicating it.
    """
    keys = ["run_id", "stem"]
    first_seen = (
        F.min(when(col("role") == role, col("modified_at"))).alias(f"{role}_at")
        for role in ROLES
    )
    ready_df = (
        set_files(listings.filter(col("size_bytes") > 0))
        .groupBy(*keys)
        .agg(*first_seen)
        .dropna()
        .withColumn("ready_at", greatest("train_at", "test_at"))
    )
    return upsert_changes(ready_df, keys, output_dir, interval)
