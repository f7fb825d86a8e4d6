"""Helpers for reading Parquet streams and running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from winnowfit.sources.storage import Location
from winnowfit.sources.tables import KeyedTable, StoredTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MAX_PENDING_BATCHES = 32
_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Location(spark, path).require("the stream's source").is_file():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> None:
    """Process all available data and return, or run until stopped if a trigger ``interval`` is given.

    Uses the on-disk RocksDB state store unless the session configures another provider.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _start_lock:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            query = writer.start()
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()


def publish_snapshot(
    agg_df: DataFrame,
    output_dir: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Materialize a small aggregate, applying ``transform`` and overwriting the table on each micro-batch."""
    spark = agg_df.sparkSession
    table = StoredTable(
        spark,
        f"{output_dir}/table",
        transform(spark.createDataFrame([], agg_df.schema)).schema,
    )
    writer = agg_df.writeStream.outputMode("complete")
    run_stream(
        spark,
        writer.foreachBatch(lambda df, _: table.replace(transform(df))),
        output_dir,
        interval,
    )
    return table.read()


def upsert_changes(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str, interval: str | None
) -> DataFrame:
    """Materialize a large aggregate by upserting each micro-batch's changed rows, with periodic
    compaction. Rows hold full values rather than increments, so replaying a batch is idempotent.
    """
    spark = agg_df.sparkSession
    schema = StructType([*agg_df.schema]).add("batch", LongType())
    table = KeyedTable(
        spark, f"{output_dir}/table", schema, keys, "batch", _MAX_PENDING_BATCHES
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df.withColumn("batch", lit(batch_id).cast("long")))

    run_stream(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        interval,
    )
    return table.read().drop("batch")
