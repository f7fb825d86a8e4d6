"""Jobs that process the prediction log.

The log has one row per line of a prediction file: the model key, ``attempt``, ``split``, ``row_no``,
``y_true``, ``y_pred`` and ``written_at``. Rows can be delivered more than once. They are deduplicated
on their full key and then aggregated per attempt, so a large run does not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    percentile_approx,
    rank,
    row_number,
    try_divide,
    when,
)

from winnowfit.functions.metrics import SPLIT_METRICS, is_scorable, split_metrics
from winnowfit.functions.numeric import finite_or_null
from winnowfit.operators.skew import exact_median
from winnowfit.session import cached, checkpoint, run_concurrently
from winnowfit.sources.storage import VersionedFolder
from winnowfit.sources.tables import KeyedTable

COMPARISON_KEYS = ["run_id", "method", "set_name"]
MODEL_KEYS = [*COMPARISON_KEYS, "algo"]
ATTEMPT_KEYS = [*MODEL_KEYS, "attempt"]
PREDICTION_KEYS = [*ATTEMPT_KEYS, "split", "row_no"]


def _deduplicate_predictions(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    return log_df.select(
        *PREDICTION_KEYS, "y_true", "y_pred", *extra_columns
    ).distinct()


def _rounded_test_error() -> Column:
    """Round test RMSE to six decimals so that models with identical predictions tie."""
    return F.round("rmse_te", 6)


def compute_latest_metrics(log_df: DataFrame) -> DataFrame:
    """Return the metrics of each model's latest ``attempt``, even if it is incomplete."""
    attempt_metrics = (
        _deduplicate_predictions(log_df).groupBy(*ATTEMPT_KEYS).agg(*split_metrics())
    )
    latest_first = Window.partitionBy(*MODEL_KEYS).orderBy(desc("attempt"))
    return (
        attempt_metrics.withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )


def score_predictions(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each model's metrics to ``results`` and invalid rows to ``quarantine``."""
    reason = when(finite_or_null("y_true").isNull(), "bad_y_true").otherwise(
        "bad_y_pred"
    )
    outputs = {
        "results": compute_latest_metrics(log_df).withColumn(
            "name", concat_ws("_", "algo", "set_name")
        ),
        "quarantine": log_df.filter(~is_scorable())
        .distinct()
        .withColumn("reason", reason),
    }
    with VersionedFolder(log_df.sparkSession, output_dir).new_version() as folder:
        results, _ = run_concurrently(
            log_df.sparkSession,
            lambda name: (folder / name).write_table(outputs[name]),
            outputs,
        )
    return results


def score_completed_attempts(log_df: DataFrame) -> DataFrame:
    """Compute metrics for every attempt that has valid rows in both splits."""
    return (
        _deduplicate_predictions(log_df.filter(is_scorable()), "written_at")
        .groupBy(*ATTEMPT_KEYS)
        .agg(F.max("written_at").alias("finished_at"), *split_metrics())
        .filter("n_tr > 0 AND n_te > 0")
        .select(*ATTEMPT_KEYS, "finished_at", *SPLIT_METRICS)
    )


def upsert_results(log_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert completed attempts into a table, one batch per attempt number, and return the table.

    Each model's highest attempt takes precedence, so batches can be replayed or arrive out of order.
    """
    with cached(score_completed_attempts(log_df)) as completed:
        table = KeyedTable(
            log_df.sparkSession,
            table_path,
            completed.schema,
            MODEL_KEYS,
            precedence="attempt",
        )
        table.create_if_missing()
        for (attempt,) in completed.select("attempt").distinct().toLocalIterator():
            table.merge(completed.filter(col("attempt") == attempt))
    return table.read()


def build_leaderboard(log_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each run's top models by test RMSE, with their rank (``place``) and the run's ``n_models``.

    Models are counted separately from the ranking so that each task shuffles only its top N rows.
    """
    candidates = checkpoint(
        compute_latest_metrics(log_df)
        .filter("n_te > 0")
        .select(*MODEL_KEYS, "rmse_te", "r2_te", "rmse_tr")
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        _rounded_test_error(), *MODEL_KEYS[1:]
    )
    top_models = candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_models.join(
        candidates.groupBy("run_id").agg(count("*").alias("n_models")), "run_id"
    )


def compare_algorithms(log_df: DataFrame) -> DataFrame:
    """Summarise each algorithm's rank against others on the same feature set, along with
    its median ratio of test RMSE to cross-validation RMSE."""
    comparison_window = Window.partitionBy(*COMPARISON_KEYS)
    ranked = checkpoint(
        compute_latest_metrics(log_df)
        .filter("n_tr > 0 AND n_te > 0")
        .select(
            "algo",
            rank()
            .over(comparison_window.orderBy(_rounded_test_error()))
            .alias("place"),
            count("*").over(comparison_window).alias("rivals"),
            try_divide("rmse_te", "rmse_tr").alias("value"),
        )
        .filter("rivals > 1")
    )
    rank_stats = ranked.groupBy("algo").agg(
        count("*").alias("n_contests"),
        count_if(col("place") == 1).alias("n_wins"),
        avg("place").alias("mean_place"),
    )
    error_ratios = exact_median(ranked, ["algo"]).withColumnRenamed(
        "median", "median_error_ratio"
    )
    return rank_stats.join(error_ratios, "algo", "left")


def compute_error_quantiles(log_df: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute the count, maximum, p50, p90 and p99 of the latest attempts' absolute errors per
    algorithm and split. Quantiles are approximate, with a rank error of ``1 / accuracy``.
    """
    superseded = (
        log_df.select(*ATTEMPT_KEYS)
        .distinct()
        .withColumn("latest", F.max("attempt").over(Window.partitionBy(*MODEL_KEYS)))
        .filter("attempt < latest")
    )
    abs_error = F.abs(col("y_pred") - col("y_true"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        _deduplicate_predictions(log_df.filter(is_scorable()))
        .join(superseded, ATTEMPT_KEYS, "left_anti")
        .groupBy("algo", "split")
        .agg(
            count("*").alias("n"),
            F.max(abs_error).alias("max_error"),
            percentile_approx(abs_error, list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )
