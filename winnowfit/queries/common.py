"""What the queries share: finding tables, declaring result columns and loading their SQL."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from winnowfit.errors import NothingToFit
from winnowfit.functions.metrics import METRICS, SPLIT_METRICS
from winnowfit.sources.frames import create_small_dataframe
from winnowfit.sources.samples import Dataset, read_samples

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

# The train and test tables of the two sample collections, and their labels.
NARROW_TABLES = ("train_samples", "test_samples")
WIDE_TABLES = ("wide_train", "wide_test")
TARGET = "hl_10"
OTHER_LABELS = ("lab_a", "lab_b", "lab_c", "lab_d", "lab_e")

METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)
SPLIT_METRICS_SCHEMA = ", ".join(f"{name} double" for name in SPLIT_METRICS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def pair_paths(data_dir: str, pair: tuple[str, str]) -> list[str]:
    return [table_path(data_dir, name) for name in pair]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_dataset(spark: SparkSession, data_dir: str, pair: tuple[str, str]) -> Dataset:
    """Both tables of a collection, with the features that they have in common."""
    train, test = (read_samples(spark, path) for path in pair_paths(data_dir, pair))
    return Dataset.from_label_block(train, test, target=TARGET)


def train_only(spark: SparkSession, data_dir: str, pair: tuple[str, str]) -> Dataset:
    """The training table of a collection, with all its features."""
    return Dataset.from_label_block(
        read_samples(spark, table_path(data_dir, pair[0])), target=TARGET
    )


def with_output_schema(schema: str) -> Callable[[Query], Query]:
    """Declare a query's columns. If there is nothing to fit, the query returns no rows."""

    def declare(query: Query) -> Query:
        @wraps(query)
        def declared(
            spark: SparkSession, data_dir: str, **options: object
        ) -> DataFrame:
            try:
                result = query(spark, data_dir, **options)
            except NothingToFit as reason:
                log.warning("%s has no result: %s", query.__name__, reason)
                return create_small_dataframe(spark, [], schema)
            fields = (
                (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)
            )
            return result.selectExpr(
                *(f"CAST(`{name}` AS {kind}) AS `{name}`" for name, kind in fields)
            )

        declared.result_schema = schema
        return declared

    return declare


def get_query_sql(name: str) -> str:
    """The DuckDB statement of a query's result, over views named like the tables."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
