"""Per-column statistics for wide tables.

Rows are unpivoted and grouped by column. This limits the aggregation to a few expressions
regardless of the column count, and each task shuffles only one partial aggregate per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from winnowfit.errors import MIN_TRAINING_ROWS
from winnowfit.functions.numeric import (
    double_array,
    f_score,
    finite_or_null,
    pearson,
    population_std,
    varies,
)
from winnowfit.functions.ranking import TIE_TOLERANCE, with_rank
from winnowfit.functions.text import name_at
from winnowfit.sources.frames import create_small_dataframe, repartition_if_small

# Spark falls back to sort-based aggregation once a sketch aggregate reaches 128 groups in a task, so stay below that.
_SKETCH_GROUPS = 120
_QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 14


def cells(
    df: DataFrame, array_col: Column | str, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with ``ordinal``, ``value`` and ``passthrough_cols``."""
    arrays_df = df.select(
        *passthrough_cols,
        (col(array_col) if isinstance(array_col, str) else array_col).alias("cells"),
    )
    # posexplode_outer avoids Spark's inferred non-empty filter, which would build each array twice.
    return arrays_df.select(
        "*", posexplode_outer("cells").alias("ordinal", "value")
    ).drop("cells")


def with_feature_names(
    stats_df: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add the ``feature`` name for each ``ordinal``. Features without statistics are kept with zero counts."""
    names_df = create_small_dataframe(
        stats_df.sparkSession, enumerate(features), "ordinal int, feature string"
    )
    return names_df.join(stats_df, "ordinal", "left").fillna(0, list(count_cols))


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's null, NaN and infinite counts, its first invalid row, and whether it is constant."""
    value = col("value")
    finite_value = finite_or_null("value")
    report_df = (
        cells(repartition_if_small(df), double_array(columns), "row_id")
        .groupBy("ordinal")
        .agg(
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value.isNaN()).alias("n_nan"),
            count_if(F.abs(value) == math.inf).alias("n_infinite"),
            F.min(when(finite_value.isNull(), col("row_id"))).alias("first_bad_row_id"),
            (~varies(finite_value)).alias("is_constant"),
        )
    )
    count_cols = ["n_rows", "n_null", "n_nan", "n_infinite"]
    return with_feature_names(report_df, columns, count_cols).fillna(
        True, ["is_constant"]
    )


def compute_approx_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Profile each feature's finite values: exact count and range, approximate quartiles and
    approximate distinct count. Runs in one pass and shuffles only sketches."""
    features_per_group = math.ceil(len(features) / _SKETCH_GROUPS)

    def build_profile_agg(col_name: str) -> Column:
        return struct(
            count(col_name).alias("n"),
            F.min(col_name).alias("min_value"),
            F.max(col_name).alias("max_value"),
            hll_sketch_estimate(
                hll_sketch_agg(
                    when(isnotnull(col_name), xxhash64(col_name)), _DISTINCT_SKETCH_BITS
                )
            ).alias("n_distinct"),
            percentile_approx(col_name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        )

    group_start = explode_outer(
        sequence(lit(0), lit(len(features) - 1), lit(features_per_group))
    )
    value_cols = {
        f"lane_{offset}": finite_or_null(get("x", col("first") + offset))
        for offset in range(features_per_group)
    }
    quartile_cols = {
        name: get("quartiles", index)
        for index, name in enumerate(("p25", "p50", "p75"))
    }
    profiles_df = (
        repartition_if_small(df)
        .select(double_array(features).alias("x"))
        .select("x", group_start.alias("first"))
        .withColumns(value_cols)
        .groupBy("first")
        .agg(array(*map(build_profile_agg, value_cols)).alias("profiles"))
        .select("first", posexplode_outer("profiles").alias("lane", "profile"))
        .select((col("first") + col("lane")).alias("ordinal"), "profile.*")
        .withColumns(quartile_cols)
        .drop("quartiles")
    )
    return with_feature_names(profiles_df, features, ["n", "n_distinct"])


def compute_feature_statistics(vectors_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, ``std`` and the correlation ``r`` with ``y`` for each ``ordinal`` of ``x``.

    This is a plain aggregation, so ``vectors_df`` may be a streaming DataFrame.
    """
    return (
        cells(vectors_df, "x", "y")
        .groupBy("ordinal")
        .agg(
            count("*").alias("n"),
            when(varies("value"), avg("value")).otherwise(F.min("value")).alias("mean"),
            population_std("value").alias("std"),
            pearson("value", "y").alias("r"),
        )
    )


def rank_by_f_test(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``feature``, ``f_score`` and ``rank`` to feature statistics. The result is empty if ``n`` is too small."""
    scored_df = stats_df.filter(col("n") >= MIN_TRAINING_ROWS).withColumns(
        {
            "feature": name_at(features, "ordinal"),
            "f_score": f_score(col("r"), col("n")),
        }
    )
    return with_rank(scored_df, col("f_score"), relative=TIE_TOLERANCE, absolute=1e-24)
