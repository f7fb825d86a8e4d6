"""Assign row IDs in input order without a global sort, as a partition offset plus the index within the partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from winnowfit.session import checkpoint, write_scratch_table

_MAX_BROADCAST_PARTITIONS = 100_000


def with_offsets(
    df: DataFrame, partition_col: str, start_index: Column | int = 0
) -> DataFrame:
    """Add ``_offset``: the number of rows with a lower ``partition_col``, minus the per-partition aggregate ``start_index``."""
    preceding_count = F.sum("rows").over(Window.orderBy(partition_col)) - col("rows")
    partition_stats_df = df.groupBy(partition_col).agg(
        count("*").alias("rows"), lit(start_index).alias("first")
    )
    offsets_df = checkpoint(
        partition_stats_df.select(
            partition_col, (preceding_count - col("first")).alias("_offset")
        )
    )
    return df.join(
        (
            broadcast(offsets_df)
            if offsets_df.count() <= _MAX_BROADCAST_PARTITIONS
            else offsets_df
        ),
        partition_col,
    )


def scan_with_row_ids(
    scan_df: DataFrame, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Select ``columns`` from a file scan and prepend a zero-based ``row_id``, consecutive across files and splits.

    File splits depend on the available executors, so the scan is materialised once as Parquet.
    """
    split_key = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    staged_df = write_scratch_table(
        scan_df.select(
            monotonically_increasing_id().alias("row_id"), *columns, split_key
        ),
        "numbered",
    )
    with_offsets_df = with_offsets(staged_df, "_split", F.min("row_id"))
    return with_offsets_df.withColumn("row_id", col("row_id") + col("_offset")).drop(
        "_split", "_offset"
    )
