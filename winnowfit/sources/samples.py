"""Parquet or CSV sample tables, with numeric feature columns followed by label columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from winnowfit.catalog import DEFAULT_LABEL_COUNT
from winnowfit.errors import InvalidInput
from winnowfit.session import run_concurrently
from winnowfit.sources.csv_files import (
    METADATA_COLUMN_TYPES,
    InputTable,
    read_csv_files,
)
from winnowfit.sources.numbering import scan_with_row_ids
from winnowfit.sources.storage import Location

log = logging.getLogger(__name__)

_PARQUET_MAGIC = b"PAR1"


def read_input(spark: SparkSession, path: str, text_label_count: int = 0) -> InputTable:
    """Read Parquet, or CSV with a header, from a file or directory.

    If there is no ``row_id`` column, one is added with each row's zero-based input position. For CSV, the last
    ``text_label_count`` columns are kept as strings, and lines with the wrong field count are quarantined.
    """
    first_file = Location(spark, path).require("the input").first_data_file()
    if first_file is None:
        raise FileNotFoundError(f"the input holds no file: {path}")
    if first_file.read_bytes(len(_PARQUET_MAGIC)) != _PARQUET_MAGIC:
        return read_csv_files(spark, path, text_label_count)
    df = spark.read.parquet(path)
    return InputTable(df if "row_id" in df.columns else scan_with_row_ids(df))


def read_samples(
    spark: SparkSession, path: str, text_label_count: int = 0
) -> DataFrame:
    """Read an input with ``read_input`` and return only its well-formed rows."""
    return read_input(spark, path, text_label_count).rows


def read_pair(
    spark: SparkSession, train_path: str, test_path: str, text_label_count: int = 0
) -> dict[str, InputTable]:
    """Read the ``train`` and ``test`` inputs concurrently."""
    inputs = run_concurrently(
        spark,
        lambda path: read_input(spark, path, text_label_count),
        (train_path, test_path),
    )
    return dict(zip(("train", "test"), inputs))


def split_feature_and_label_names(
    df: DataFrame, label_count: int
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Split a table's non-metadata column names into features and trailing labels."""
    names = tuple(name for name in df.columns if name not in METADATA_COLUMN_TYPES)
    if not 1 <= label_count < len(names):
        raise InvalidInput(
            f"the label count must be between 1 and {len(names) - 1} "
            f"for a table of {len(names)} columns, not {label_count}"
        )
    return names[:-label_count], names[-label_count:]


def get_common_features(train: Sequence[str], test: Sequence[str]) -> tuple[str, ...]:
    """Return the features in both train and test, in train order. Log a warning if the lists differ."""
    test_features = set(test)
    common = tuple(name for name in train if name in test_features)
    if not common:
        raise InvalidInput("train and test have no feature in common")
    if tuple(train) != tuple(test):
        dropped = sorted(test_features.symmetric_difference(train))
        log.warning(
            "train and test features differ: keeping %d, dropping %s",
            len(common),
            dropped,
        )
    return common


@dataclass(frozen=True)
class Dataset:
    """A training table, an optional test table, and their feature, label and target column names.

    Labels may be strings, in which case target values that are not decimal numbers are treated as missing.
    """

    train: DataFrame
    test: DataFrame | None
    features: tuple[str, ...]
    labels: tuple[str, ...]
    target: str

    def __post_init__(self) -> None:
        expected_types = dict.fromkeys(self.features, NumericType) | {
            self.target: NumericType | StringType
        }
        for role, df in self.tables().items():
            invalid_columns = [
                field.name
                for field in df.schema
                if not isinstance(
                    field.dataType, expected_types.get(field.name, object)
                )
            ]
            if invalid_columns:
                raise InvalidInput(
                    f"columns of the {role} table are not numeric: {invalid_columns[:5]}"
                )

    @classmethod
    def from_label_block(
        cls,
        train: DataFrame,
        test: DataFrame | None = None,
        label_count: int = DEFAULT_LABEL_COUNT,
        target: str | None = None,
    ) -> Dataset:
        """Create a dataset with the last ``label_count`` columns as labels. The target defaults to the last label."""
        features, labels = split_feature_and_label_names(train, label_count)
        if target and target not in labels:
            raise InvalidInput(
                f"the target {target!r} is none of the labels {list(labels)}"
            )
        if test is not None:
            test_features, test_labels = split_feature_and_label_names(
                test, label_count
            )
            features = get_common_features(features, test_features)
            if test_labels != labels:
                log.warning(
                    "train has the labels %s, but test has %s", labels, test_labels
                )
        return cls(train, test, features, labels, target or labels[-1])

    @classmethod
    def from_label_name(
        cls,
        train: DataFrame,
        test: DataFrame,
        label: str,
        drop_columns: Sequence[str] = (),
    ) -> Dataset:
        """Create a dataset whose features are all common columns except metadata, ``label`` and ``drop_columns``."""
        excluded = {*METADATA_COLUMN_TYPES, *drop_columns, label}
        feature_lists = (
            [name for name in df.columns if name not in excluded]
            for df in (train, test)
        )
        return cls(
            train, test, get_common_features(*feature_lists), (label,), label
        ).predicting(label)

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {"train": self.train} | (
            {} if self.test is None else {"test": self.test}
        )

    def labels_of(self, role: str) -> tuple[str, ...]:
        """Return the label columns of the given table. Test labels may differ from train labels."""
        df = self.tables()[role]
        has_all_labels = set(self.labels) <= set(df.columns)
        return (
            self.labels
            if has_all_labels
            else split_feature_and_label_names(df, len(self.labels))[1]
        )

    def predicting(self, label: str) -> Dataset:
        """Return a copy with ``label`` as the target and excluded from the features. It must exist in every table."""
        for role, df in self.tables().items():
            if label not in df.columns:
                raise InvalidInput(f"the {role} table has no label {label!r}")
        return replace(self, target=label).keeping(set(self.features) - {label})

    def keeping(self, features: set[str]) -> Dataset:
        """Return a copy restricted to ``features``, so that scans can prune the other feature columns."""
        return replace(
            self, features=tuple(name for name in self.features if name in features)
        )
