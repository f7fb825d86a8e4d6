"""Queries that each fit, cross-validate and evaluate one type of regressor.

The prediction queries write and return the out-of-fold and test predictions. The model's
parameters and metrics are written alongside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winnowfit.catalog import DEFAULT_SIZES
from winnowfit.operators.linear_model import compute_training_moments
from winnowfit.operators.regressors import get_regressor
from winnowfit.operators.regressors.linear import solve
from winnowfit.operators.regressors.svr import fit_linear_svr
from winnowfit.operators.rows import open_rows
from winnowfit.plans.diagnostics import (
    compare_nested_selection,
    compare_scaling_modes,
    compute_error_by_group,
)
from winnowfit.plans.training import TrainingSettings, train_algorithms
from winnowfit.queries.common import (
    METRICS_SCHEMA,
    NARROW_TABLES,
    WIDE_TABLES,
    with_output_schema,
    load_dataset,
    train_only,
)
from winnowfit.session import make_output_path
from winnowfit.sources.frames import create_small_dataframe
from winnowfit.sources.samples import Dataset

_PREDICTIONS_SCHEMA = (
    "split string, row_id bigint, fold int, y_true double, y_pred double"
)
_COEFFICIENTS_SCHEMA = "algo string, term string, weight double"
_SVR_WEIGHTS_SCHEMA = "term string, weight double, objective double, n bigint"


def _train_and_predict(dataset: Dataset, algo: str, scale: bool = False) -> DataFrame:
    output_dir = make_output_path(dataset.spark, f"predictions-{algo}")
    return train_algorithms(
        dataset, TrainingSettings([algo], scale=scale), output_dir
    ).predictions


@with_output_schema(_PREDICTIONS_SCHEMA)
def least_squares_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with ordinary least squares, using the minimum-norm solution for collinear features."""
    return _train_and_predict(load_dataset(spark, data_dir, NARROW_TABLES), "LR")


@with_output_schema(_PREDICTIONS_SCHEMA)
def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with ridge regression on all standardised features of the wide table."""
    return _train_and_predict(
        load_dataset(spark, data_dir, WIDE_TABLES), "RID", scale=True
    )


@with_output_schema(_PREDICTIONS_SCHEMA)
def lasso_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with lasso regression on all unscaled features of the wide table."""
    return _train_and_predict(load_dataset(spark, data_dir, WIDE_TABLES), "LAS")


@with_output_schema(_PREDICTIONS_SCHEMA)
def elastic_net_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with an elastic net on all standardised features of the wide table."""
    return _train_and_predict(
        load_dataset(spark, data_dir, WIDE_TABLES), "ENR", scale=True
    )


@with_output_schema(_PREDICTIONS_SCHEMA)
def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a single regression tree, grown until its leaves are pure."""
    return _train_and_predict(load_dataset(spark, data_dir, NARROW_TABLES), "DTR")


@with_output_schema(_PREDICTIONS_SCHEMA)
def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the mean of 100 fully grown trees fitted on bootstrap samples."""
    return _train_and_predict(load_dataset(spark, data_dir, NARROW_TABLES), "RFR")


@with_output_schema(_PREDICTIONS_SCHEMA)
def svr_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with RBF-kernel support vector regression on standardised features."""
    return _train_and_predict(
        load_dataset(spark, data_dir, NARROW_TABLES), "SVR", scale=True
    )


@with_output_schema(_PREDICTIONS_SCHEMA)
def mlp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with an MLP (one hidden layer of 100 units) on standardised features."""
    return _train_and_predict(
        load_dataset(spark, data_dir, NARROW_TABLES), "MLP", scale=True
    )


@with_output_schema(_PREDICTIONS_SCHEMA)
def adaboost_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the weighted median of up to 50 shallow trees, each upweighting high-error rows."""
    return _train_and_predict(load_dataset(spark, data_dir, NARROW_TABLES), "AD")


@with_output_schema(_PREDICTIONS_SCHEMA)
def gradient_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with 100 gradient-boosted trees of depth 3."""
    return _train_and_predict(load_dataset(spark, data_dir, NARROW_TABLES), "GBR")


@with_output_schema(_PREDICTIONS_SCHEMA)
def regularized_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with 100 gradient-boosted trees of depth 6 with regularised leaf weights."""
    return _train_and_predict(load_dataset(spark, data_dir, NARROW_TABLES), "XGB")


@with_output_schema(_COEFFICIENTS_SCHEMA)
def final_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four linear models on all training rows and return their coefficients in original units."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    moments = compute_training_moments(dataset)
    terms = [*dataset.features, "intercept"]
    coefficient_rows = [
        (algo, term, weight)
        for algo in ("LR", "RID", "LAS", "ENR")
        for term, weight in zip(terms, solve(moments, get_regressor(algo).trial(())))
    ]
    return create_small_dataframe(spark, coefficient_rows, _COEFFICIENTS_SCHEMA)


@with_output_schema(_SVR_WEIGHTS_SCHEMA)
def linear_svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVR on standardised features and return its weights and final objective value."""
    dataset = train_only(spark, data_dir, NARROW_TABLES)
    with open_rows(dataset, shuffled=True) as rows:
        model = fit_linear_svr(rows.standardized())
    terms = zip([*dataset.features, "intercept"], [*model.weights, model.intercept])
    return create_small_dataframe(
        spark,
        [(*term, model.objective, rows.count) for term in terms],
        _SVR_WEIGHTS_SCHEMA,
    )


@with_output_schema(f"mode string, n bigint, {METRICS_SCHEMA}")
def scaling_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare elastic net out-of-fold error with no scaling, global scaling and per-fold scaling."""
    return compare_scaling_modes(train_only(spark, data_dir, NARROW_TABLES), "ENR")


@with_output_schema(f"mode string, k int, {METRICS_SCHEMA}")
def nested_selection_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a ridge model's optimistic bias from selecting features on all rows instead of per fold."""
    return compare_nested_selection(
        train_only(spark, data_dir, WIDE_TABLES), "RID", DEFAULT_SIZES
    )


@with_output_schema(
    f"batch_id bigint, n bigint, n_train bigint, bias double, {METRICS_SCHEMA}"
)
def holdout_error_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute least-squares holdout error per measurement batch to detect anomalous batches."""
    return compute_error_by_group(
        load_dataset(spark, data_dir, NARROW_TABLES), "LR", "batch_id"
    )
