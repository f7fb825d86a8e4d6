"""A standard scaler that can be persisted and applied to other tables or to streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, transform, when

from winnowfit.functions.numeric import (
    double_array,
    double_literals,
    finite_or_null,
    population_std,
)
from winnowfit.operators.profiling import cells, with_feature_names
from winnowfit.sources.frames import collect_at_most, repartition_if_small

MAX_FEATURES = 100_000


def compute_scaler_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, ``std`` and ``scale`` over the finite values of each feature.

    ``std`` divides by n, whereas Spark ML's scaler divides by n - 1. Constant features have a scale of 1.
    """
    value, std = finite_or_null("value"), col("std")
    stats_df = (
        cells(repartition_if_small(df), double_array(features))
        .groupBy("ordinal")
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            population_std(value).alias("std"),
        )
    )
    stats_with_scale_df = stats_df.withColumn(
        "scale", when(std == 0, 1.0).otherwise(std)
    )
    return with_feature_names(stats_with_scale_df, features, ["n"])


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales. Both are None for a feature with no finite values."""

    features: Sequence[str]
    mean: Sequence[float | None]
    scale: Sequence[float | None]

    @classmethod
    def from_statistics(cls, stats_df: DataFrame) -> Scaler:
        params_df = stats_df.select("ordinal", "feature", "mean", "scale")
        _, *fields = zip(*sorted(collect_at_most(params_df, MAX_FEATURES, "features")))
        return cls(*fields)

    def scaled(self) -> Column:
        """Return an array column of standardized features, resolved by name. Non-finite values become null."""
        mean = double_literals(self.mean)
        scale = double_literals(self.scale)
        return transform(
            double_array(self.features),
            lambda value, index: (finite_or_null(value) - mean[index]) / scale[index],
        )
