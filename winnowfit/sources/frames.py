"""Helpers for moving small, bounded results between the driver and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from winnowfit.errors import SizeLimitError


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows per feature or model, converting NaN to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(spark_schema)
    arrays = [
        pa.array(column, field.type, from_pandas=True)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a settings table, raising rather than truncating if it has more than ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(
            f"more than {limit} {description}; run them in several jobs"
        )
    return rows


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def scan_partitions(scan_df: DataFrame) -> int:
    """Return the number of partitions in a table scan. This only plans the query and does not run a job."""
    return scan_df.select().rdd.getNumPartitions()


def get_row_counts(scan_df: DataFrame) -> tuple[int, int]:
    """Return the row counts of a table and its largest partition. Splits with no row group midpoint are empty."""
    total_rows, max_partition_rows = (
        scan_df.select()
        .groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return total_rows or 0, max_partition_rows or 0


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive work. Large scans and streams are unchanged."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.isStreaming or 2 * scan_partitions(scan_df) > parallelism
        else scan_df.repartition(parallelism)
    )
