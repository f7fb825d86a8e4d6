"""Skew-resistant joins, running totals and medians for data where one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from winnowfit.session import checkpoint


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join keys with ``salt_col``.

    Each lookup row is replicated only for the salts that occur with its key, so unskewed keys add
    no overhead and a hot key is joined in as many tasks as it has salts.
    """
    salted_lookup_df = df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    return df.join(salted_lookup_df, [*keys, salt_col], how)


def with_value_ranks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the per-key columns ``preceding`` (count of smaller values) and ``total`` (count of all values).

    The input has one row per key and distinct ``value``, with its count ``n``, so range partitions are
    balanced. Rows are sorted only within their range; the window over a whole key sees one row per range.
    Spark samples the range boundaries, so the partitions are checkpointed to keep them consistent
    across readers and retries.
    """
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(*keys, "value").withColumn(
            "range", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    range_window = Window.partitionBy(*keys, "range")

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("n").over(window) - col("n")

    offsets_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "offset": count_preceding(key_window.orderBy("range")),
                "total": F.sum("n").over(key_window),
            }
        )
        .drop("n")
    )
    preceding = col("offset") + count_preceding(range_window.orderBy("value"))
    return (
        partitioned_df.join(offsets_df, [*keys, "range"])
        .withColumn("preceding", preceding)
        .drop("range", "offset")
    )


def exact_median(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` of non-null ``value`` per key, without shuffling a whole key to one task."""
    counts_df = (
        df.dropna(subset="value").groupBy(*keys, "value").agg(count("*").alias("n"))
    )
    ranked_df = with_value_ranks(counts_df, keys)

    def value_at(rank_expr: str) -> Column:
        contains_rank = expr(f"{rank_expr} BETWEEN preceding AND preceding + n - 1")
        return F.max(when(contains_rank, col("value")))

    median = value_at("(total - 1) div 2") / 2 + value_at("total div 2") / 2
    return ranked_df.groupBy(*keys).agg(median.alias("median"))
