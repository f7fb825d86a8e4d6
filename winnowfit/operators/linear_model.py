"""A fitted linear model that can be stored as a table and evaluated as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from winnowfit.errors import require_training_rows
from winnowfit.functions.numeric import (
    as_double,
    complete_rows,
    double_literals,
    weighted_sum,
)
from winnowfit.operators.moments import Moments, merge_statistics
from winnowfit.operators.regressors import get_regressor
from winnowfit.operators.regressors.linear import solve
from winnowfit.operators.rows import scan_rows
from winnowfit.operators.scaling import MAX_FEATURES, Scaler
from winnowfit.sources.frames import collect_at_most, create_small_dataframe
from winnowfit.sources.samples import Dataset

MODEL_SCHEMA = "ordinal int, feature string, mean double, scale double, weight double, intercept double"


def compute_training_moments(dataset: Dataset) -> Moments:
    """Compute the moments of all complete training rows in a single scan."""
    rows = scan_rows(dataset.train, dataset.features, dataset.target)
    moments_by_fold = rows.fold_moments()
    require_training_rows(rows.count)
    return merge_statistics(moments_by_fold.values())


@dataclass(frozen=True)
class LinearModel:
    """A linear model applied to a scaler's output. With scaling disabled, the scaler only centres."""

    scaler: Scaler
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, dataset: Dataset, algo: str, scale: bool = False) -> LinearModel:
        """Fit LR, RID, LAS or ENR with its default parameters on all complete training rows."""
        moments = compute_training_moments(dataset)
        shift = np.append(moments.summary.mean[:-1], 0)
        divisor = np.ones(len(dataset.features) + 1)
        if scale:
            divisor[:-1] = moments.summary.scale[:-1]
        *weights, intercept = solve(
            moments.rescaled(shift, divisor), get_regressor(algo).trial(())
        ).tolist()
        return cls(
            Scaler(dataset.features, shift[:-1].tolist(), divisor[:-1].tolist()),
            weights,
            intercept,
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LinearModel:
        rows = sorted(collect_at_most(model_df, MAX_FEATURES, "features"))
        _, features, mean, scale, weights, intercepts = zip(*rows)
        return cls(Scaler(features, mean, scale), weights, intercepts[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = zip(
            self.scaler.features, self.scaler.mean, self.scaler.scale, self.weights
        )
        rows = [(ordinal, *term, self.intercept) for ordinal, term in enumerate(terms)]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    def prediction(self) -> Column:
        """Return the prediction expression, which is null if any feature is not finite."""
        return weighted_sum(
            self.scaler.scaled(), double_literals(self.weights), lit(self.intercept)
        )

    def scored(self, samples_df: DataFrame, target: str) -> DataFrame:
        """Filter a batch or streaming DataFrame to complete rows and add ``y_true`` and ``y_pred``."""
        complete_df = complete_rows(samples_df, [*self.scaler.features, target])
        return complete_df.withColumns(
            {"y_true": as_double(target), "y_pred": self.prediction()}
        )
