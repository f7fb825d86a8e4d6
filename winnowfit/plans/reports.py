"""Training job outputs: predictions, parameters, tuning scores and results."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from winnowfit.catalog import Params
from winnowfit.functions.metrics import SPLIT_METRICS, split_metrics
from winnowfit.functions.text import name_at
from winnowfit.operators.blocks import HOLDOUT
from winnowfit.operators.regressors import GridSearchResult
from winnowfit.plans.feature_sets import FeatureSet
from winnowfit.sources.frames import create_small_dataframe
from winnowfit.sources.storage import Location

MODEL_KEY_COLUMNS = ["selector", "set_name", "algo"]
_STORED_PREDICTIONS_SCHEMA = "selector string, set_name string, algo string, ID bigint, pred double, true double, fold int, split string"
# Headers of the CSV reports.
_PARAMETERS_HEADER = ("Selector", "Method", "Features", "Parameters", "Tuned")
_TUNING_HEADER = ("Selector", "Method", "Features", "Parameters", "Mean_R2")
METRIC_HEADERS = (
    "MAE_tr",
    "RMSE_tr",
    "PCC_tr",
    "R2_tr",
    "MAE_te",
    "RMSE_te",
    "PCC_te",
    "R2_te",
)
_RESULTS_HEADER = ("Selector", "Name", *METRIC_HEADERS, "Status", "Reason")


@dataclass(frozen=True)
class Model:
    feature_set: FeatureSet
    algo: str

    @property
    def key(self) -> tuple[str, str, str]:
        return self.feature_set.method, self.feature_set.name, self.algo


@dataclass(frozen=True)
class ModelOutcome:
    """The result of training one model: its parameters and predictions path, or a failure reason."""

    model: Model
    params: Params | None = None
    search: GridSearchResult | None = None
    predictions_path: str | None = None
    failure: str | None = None

    @property
    def status(self) -> str:
        return "failed" if self.failure else "ok"


@dataclass(frozen=True)
class Evaluation:
    """The stored output of a training job.

    ``predictions`` has the columns ``selector, set_name, algo, split, fold, row_id, y_true, y_pred``.
    ``results`` has one row per model, including failed models, with ``status`` and eight metrics.
    """

    outcomes: Sequence[ModelOutcome]
    predictions: DataFrame
    results: DataFrame
    folder: Location


def write_predictions(
    predictions: DataFrame,
    models: Sequence[Model],
    folder: Location,
    batch_id: str,
    file_format: str = "parquet",
) -> str:
    """Write the predictions for one batch of models. The ``trial`` column indexes into ``models``.

    Parquet output is one table for all models. CSV is for manual inspection, so it is partitioned by model.
    """
    is_cv = col("fold") != HOLDOUT
    keys = zip(MODEL_KEY_COLUMNS, zip(*(model.key for model in models)))
    path = (folder / "predictions" / f"batch={batch_id}").path
    predictions.select(
        *(name_at(values, "trial").alias(name) for name, values in keys),
        col("row_id").alias("ID"),
        col("y_pred").alias("pred"),
        col("y_true").alias("true"),
        when(is_cv, col("fold")).alias("fold"),
        when(is_cv, "cv").otherwise("test").alias("split"),
    ).write.save(
        path,
        file_format,
        partitionBy=[*MODEL_KEY_COLUMNS, "split"] if file_format == "csv" else "split",
        header=True,
    )
    return path


def _read_predictions(
    outcomes: Sequence[ModelOutcome], folder: Location, file_format: str
) -> DataFrame:
    paths = sorted({outcome.predictions_path for outcome in outcomes} - {None})
    options = (
        {"basePath": (folder / "predictions").path, "header": True} if paths else {}
    )
    predictions = folder.spark.read.load(
        paths, file_format, _STORED_PREDICTIONS_SCHEMA, **options
    )
    return predictions.drop("batch").withColumnsRenamed(
        {"ID": "row_id", "pred": "y_pred", "true": "y_true"}
    )


def write_results(results: DataFrame, folder: Location) -> DataFrame:
    """Write one row per model to a table and a CSV report, and return the stored table."""
    stored_results = (folder / "results").write_table(results)
    rows = stored_results.select(
        "selector", "name", *SPLIT_METRICS, "status", "reason"
    ).collect()
    (folder / "results.csv").write_csv(
        _RESULTS_HEADER, sorted(rows, key=lambda row: row[:2])
    )
    return stored_results


def write_reports(
    outcomes: Sequence[ModelOutcome],
    folder: Location,
    prediction_format: str = "parquet",
) -> Evaluation:
    """Score the stored predictions in one aggregation, then write the results and parameters."""
    predictions = _read_predictions(outcomes, folder, prediction_format)
    statuses = create_small_dataframe(
        folder.spark,
        [
            (*o.model.key, len(o.model.feature_set.features), o.status, o.failure)
            for o in outcomes
        ],
        "selector string, set_name string, algo string, n_features int, status string, reason string",
    )
    scored = statuses.join(
        predictions.groupBy(*MODEL_KEY_COLUMNS).agg(*split_metrics()),
        MODEL_KEY_COLUMNS,
        "left",
    )
    results = write_results(
        scored.withColumn("name", concat_ws("_", "algo", "set_name")), folder
    )

    def format_model_fields(outcome: ModelOutcome, params: Params) -> tuple[str, ...]:
        selector, set_name, algo = outcome.model.key
        return selector, algo, set_name, json.dumps(params)

    parameter_rows = [
        (*format_model_fields(o, o.params), o.search is not None)
        for o in outcomes
        if not o.failure
    ]
    (folder / "parameters.csv").write_csv(_PARAMETERS_HEADER, parameter_rows)
    tuning_rows = [
        (*format_model_fields(outcome, trial.params), score)
        for outcome in outcomes
        if outcome.search
        for trial, score in zip(outcome.search.trials, outcome.search.mean_r2.tolist())
    ]
    if tuning_rows:
        (folder / "tuning.csv").write_csv(_TUNING_HEADER, tuning_rows)
    return Evaluation(outcomes, predictions, results, folder)
