"""Per-key ridge regression for high-cardinality keys with any number of rows and features.

Each key's rows are split into bounded parts. Each part is reduced to a factor of its scatter matrix,
no larger than the part itself or its column count squared. Factors are merged by tree aggregation
(tall-skinny QR, Demmel et al. 2012), so no key has to fit in one task and no model is collected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from winnowfit.operators.blocks import matrix_to_lists, lists_to_matrix
from winnowfit.session import ship_package

PART_VALUES = 2**20
_FAN_IN = 16

# Row count, column means, and a factor R such that R.T @ R is the scatter matrix.
_QrStats = tuple[int, np.ndarray, np.ndarray]
_Reducer = Callable[[pa.Table], _QrStats]


def _qr_reduce(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix, mode="r") if len(matrix) > matrix.shape[1] else matrix


def _column_means(values: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Compute optionally weighted column means. The result is exact for constant columns."""
    return values[0] + np.average(values - values[0], axis=0, weights=weights)


def _factorize_rows(rows: pa.Table) -> _QrStats:
    values = lists_to_matrix(rows.sort_by("row_no")["values"])
    mean = _column_means(values)
    return len(values), mean, _qr_reduce(values - mean)


def _merge_factors(parts: pa.Table) -> _QrStats:
    counts = parts["count"].to_numpy()
    means = lists_to_matrix(parts["mean"])
    mean = _column_means(means, counts)
    within_factor = pc.list_flatten(parts["factor"]).to_numpy().reshape(-1, len(mean))
    between_factor = np.sqrt(counts)[:, None] * (means - mean)
    return counts.sum(), mean, _qr_reduce(np.vstack([within_factor, between_factor]))


def _factorize_per_part(
    level_df: DataFrame, key: str, reduce_group: _Reducer
) -> DataFrame:
    def factorize_group(group: pa.Table) -> pa.Table:
        count, mean, factor = reduce_group(group)
        array_columns = {
            "mean": matrix_to_lists(mean[None]),
            "factor": matrix_to_lists(factor.reshape(1, -1)),
        }
        return pa.table(
            {key: group[key][:1], "part": group["part"][:1], "count": [count]}
            | array_columns
        )

    schema = (
        f"{key} long, part long, count long, mean array<double>, factor array<double>"
    )
    return level_df.groupBy(key, "part").applyInArrow(factorize_group, schema)


def _solve_per_key(
    level_df: DataFrame, key: str, reduce_group: _Reducer, alpha: float
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        _, mean, factor = reduce_group(group)
        u, singular_values, vt = np.linalg.svd(factor[:, :-1], full_matrices=False)
        weights = (
            factor[:, -1] @ u * singular_values / (singular_values**2 + alpha)
        ) @ vt
        weights *= factor[:, :-1].any(axis=0)
        model = {
            "weights": matrix_to_lists(weights[None]),
            "intercept": [mean[-1] - mean[:-1] @ weights],
        }
        return pa.table({key: group[key][:1]} | model)

    schema = f"{key} long, weights array<double>, intercept double"
    return level_df.groupBy(key).applyInArrow(fit_group, schema)


def fit_ridge_per_key(
    rows: DataFrame, key: str, max_values: int, alpha: float = 1.0
) -> DataFrame:
    """Fit the ``weights`` and ``intercept`` that minimize ``SSE + alpha * sum(w^2)`` for each key.

    ``rows`` has a bigint ``key``, a zero-based ``row_no`` per key, and a ``values`` array with the
    target last. ``max_values`` bounds ``(row_no + 1) * size(values)`` and sets the aggregation depth.
    """
    ship_package(rows.sparkSession)
    level_df = rows.withColumn("part", expr(f"row_no * size(values) div {PART_VALUES}"))
    reduce_group = _factorize_rows
    max_part_id = max_values // PART_VALUES
    while max_part_id:
        factors_df = _factorize_per_part(level_df, key, reduce_group)
        level_df = factors_df.withColumn("part", expr(f"part div {_FAN_IN}"))
        reduce_group = _merge_factors
        max_part_id = max_part_id // _FAN_IN
    return _solve_per_key(level_df, key, reduce_group, alpha)
