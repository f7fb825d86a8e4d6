"""Streaming inference with a saved model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    unix_seconds,
    when,
)

from winnowfit.functions.metrics import bias, error_metrics
from winnowfit.functions.numeric import as_double, double_array, finite_or_null
from winnowfit.operators.linear_model import MODEL_SCHEMA, LinearModel
from winnowfit.sources.tables import StoredTable
from winnowfit.streaming.runner import publish_snapshot, run_stream


def load_or_fit_model(
    spark: SparkSession, output_dir: str, fit: Callable[[], LinearModel]
) -> LinearModel:
    """Load the scaler and model from ``output_dir``. They are fitted and saved on the first call only,
    so a restarted stream keeps scoring with the same model."""
    table = StoredTable(spark, f"{output_dir}/model", MODEL_SCHEMA)
    if not table.exists():
        table.replace(fit().to_table(spark))
    return LinearModel.from_table(table.read())


def score_samples(
    samples_df: DataFrame,
    model: LinearModel,
    target: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append ``row_id, y_pred, y_true`` for each sample to a table, exactly once.

    Samples with invalid features are quarantined in the ``status=rejected`` partition along with
    the invalid values. Scored and rejected rows share one sink, so they are committed atomically.
    """
    features = model.scaler.features
    is_rejected = isnull("y_pred")
    feature_map = map_from_arrays(lit(list(features)), double_array(features))
    predictions_df = samples_df.withColumn("y_pred", model.prediction()).select(
        "row_id",
        "y_pred",
        finite_or_null(as_double(target)).alias("y_true"),
        when(
            is_rejected,
            map_filter(feature_map, lambda _, v: finite_or_null(v).isNull()),
        ).alias("bad_values"),
        when(is_rejected, "rejected").otherwise("scored").alias("status"),
    )
    path = f"{output_dir}/predictions"
    writer = (
        predictions_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    run_stream(samples_df.sparkSession, writer, output_dir, interval)
    return samples_df.sparkSession.read.schema(predictions_df.schema).parquet(path)


def track_daily_error(
    samples_df: DataFrame,
    model: LinearModel,
    target: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the model's error metrics per UTC measurement ``day``, with one state row per day."""
    utc_day = date_from_unix_date(
        floor(unix_seconds("measured_at") / 86_400).cast("int")
    )
    scored_df = model.scored(samples_df.dropna(subset="measured_at"), target)
    return publish_snapshot(
        scored_df.groupBy(utc_day.alias("day")).agg(bias(), *error_metrics()),
        output_dir,
        interval,
    )
