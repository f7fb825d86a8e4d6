"""Skew-tolerant aggregations, lookup joins and running totals for tables where one key may dominate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from winnowfit.operators.skew import salted_join
from winnowfit.session import checkpoint

# An aggregate function and its input column. It must be able to merge its own partial results (e.g. min, max, sum).
Aggregation = tuple[Callable[[Column], Column], Column]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(df: DataFrame, *columns: str) -> Column:
    """Return a salt that spreads a key's rows by hashing ``columns`` modulo the shuffle partition count."""
    return pmod(xxhash64(*columns), lit(shuffle_partitions(df)))


def aggregate_with_salt(
    salted_df: DataFrame, keys: Sequence[str], **folds: Aggregation
) -> DataFrame:
    """Aggregate by ``keys`` in two stages, returning each group's result once per ``salt`` value in the group."""
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg(col).alias(name) for name, (agg, col) in folds.items())
    )
    group_window = Window.partitionBy(*keys)
    return partial_df.withColumns(
        {name: agg(F.col(name)).over(group_window) for name, (agg, _) in folds.items()}
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **folds: Aggregation
) -> DataFrame:
    """Add aggregates like a window over the non-null ``keys``, without shuffling a whole group to one task."""
    salted_df = rows.withColumn("salt", salt_column(rows, salt_by))
    return salted_df.join(
        aggregate_with_salt(salted_df, keys, **folds), [*keys, "salt"]
    ).drop("salt")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a salted left join against a lookup table with one row per ``key``."""
    return salted_join(
        rows.withColumn("salt", salt_column(rows, salt_by)),
        lookup,
        [key],
        "salt",
        "left",
    ).drop("salt")


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], /, **amounts: Column
) -> DataFrame:
    """Add a global running total of each amount, ordered by ``order_by`` and including the current row.

    Rows are sorted only within balanced range partitions; the global window sees one row per partition.
    Spark samples the range bounds, so the partitions are checkpointed to stay consistent across reads and retries.
    """
    ranged_df = (
        rows.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn("range", spark_partition_id())
    )
    ranged_df = checkpoint(ranged_df)
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = struct(
        *(
            coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
            for name in amounts
        )
    )
    range_totals = ranged_df.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    return (
        ranged_df.repartitionById(shuffle_partitions(rows), "range")
        .join(broadcast(range_totals.select("range", offsets.alias("before"))), "range")
        .withColumns(
            {
                name: F.col("before")[name] + F.sum(name).over(running_window)
                for name in amounts
            }
        )
        .drop("range", "before")
    )
