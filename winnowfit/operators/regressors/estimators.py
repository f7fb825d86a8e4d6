"""Adapter for benchmarking any Spark ML regressor on the same folds as the built-in algorithms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from winnowfit.operators.regressors.base import TableLearner, Trial
from winnowfit.operators.rows import SparkRows
from winnowfit.sources.frames import union_all


class EstimatorLearner(TableLearner):
    """A learner that wraps a Spark ML estimator.

    ``estimator_factory`` takes a trial's parameters as keyword arguments, like the classes in
    ``pyspark.ml.regression``. Each trial and fold is fitted separately, with no shared passes.
    """

    def __init__(self, estimator_factory: Callable[..., Estimator]):
        self._make = estimator_factory

    def predict_folds(
        self,
        train_rows: SparkRows,
        scoring_rows: SparkRows,
        trials: Sequence[Trial],
        folds: Sequence[int],
    ) -> DataFrame:
        def fit_and_predict(job: tuple[tuple[int, Trial], int]) -> DataFrame:
            (trial_index, trial), fold = job
            feature_array = expr(
                f"array({', '.join(f'x[{column}]' for column in trial.columns)})"
            )
            input_cols = {"features": array_to_vector(feature_array), "label": col("y")}
            model = self._make(**trial.params).fit(
                train_rows.table().filter(col("fold") != fold).withColumns(input_cols)
            )
            predictions_df = model.transform(
                scoring_rows.table().filter(col("fold") == fold).withColumns(input_cols)
            )
            return predictions_df.selectExpr(
                f"{trial_index} AS trial",
                "fold",
                "row_id",
                "y AS y_true",
                "prediction AS y_pred",
            )

        return union_all(
            train_rows.fit_each(
                fit_and_predict, list(product(enumerate(trials), folds))
            )
        )
