"""Regression metrics as aggregates over the columns ``y_true`` and ``y_pred``.

The metrics are built from mergeable sums, so Spark can partially aggregate before the shuffle and
a model with many rows does not cause skew. They also work in streaming aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from winnowfit.functions.numeric import is_finite, pearson, varies

# Out-of-fold predictions on training rows, and predictions on held-out rows.
SPLIT_SUFFIXES = {"cv": "_tr", "test": "_te"}
METRICS = ("mae", "rmse", "pcc", "r2")
SPLIT_METRICS = tuple(
    name + suffix for suffix in SPLIT_SUFFIXES.values() for name in METRICS
)


def is_scorable() -> Column:
    """Return whether both ``y_true`` and ``y_pred`` are finite. The result is never null."""
    return coalesce(is_finite("y_true") & is_finite("y_pred"), lit(False))


def error_metrics(condition: Column | None = None, suffix: str = "") -> list[Column]:
    """Compute ``n``, ``mae``, ``rmse``, ``pcc`` and ``r2`` over scorable rows. Undefined metrics are null."""
    is_included = is_scorable() if condition is None else condition & is_scorable()
    actual = when(is_included, col("y_true"))
    predicted = when(is_included, col("y_pred"))
    error = predicted - actual
    mse = avg(error * error)
    metrics = {
        "n": count(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(mse),
        "pcc": pearson(actual, predicted),
        "r2": when(varies(actual), 1 - try_divide(mse, var_pop(actual))),
    }
    return [metric.alias(name + suffix) for name, metric in metrics.items()]


def split_metrics() -> list[Column]:
    """Return suffixed metric columns for both values of the ``split`` column."""
    return [
        metric
        for split, suffix in SPLIT_SUFFIXES.items()
        for metric in error_metrics(col("split") == split, suffix)
    ]


def bias() -> Column:
    """Compute the mean signed error, ``y_pred - y_true``."""
    return avg(col("y_pred") - col("y_true")).alias("bias")
