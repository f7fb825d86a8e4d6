"""Queries over the uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winnowfit.plans.uploads import (
    load_typed_rows,
    select_features_per_upload,
    train_per_upload,
)
from winnowfit.queries.common import METRICS_SCHEMA, with_output_schema, table
from winnowfit.session import make_output_path
from winnowfit.sources.uploads import (
    align_columns,
    file_headers,
    paired_headers,
    validate_files,
)


@with_output_schema(
    "dataset_id bigint, role string, n_columns int, n_good bigint, n_wrong_width bigint, "
    "n_not_numeric bigint, first_bad_line bigint, first_bad_column string, status string"
)
def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the expected input format and report its first invalid cell."""
    return validate_files(table(spark, data_dir, "csv_lines"))


@with_output_schema(
    "dataset_id bigint, common array<string>, train_only array<string>, test_only array<string>, "
    "features_differ boolean, labels_differ boolean"
)
def align_train_test_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common, train-only and test-only features of each train/test pair."""
    aligned_df = align_columns(
        paired_headers(file_headers(table(spark, data_dir, "csv_lines")))
    )
    return aligned_df.filter("size(train_features) > 0 AND size(test_features) > 0")


@with_output_schema(
    "dataset_id bigint, role string, row_no bigint, "
    "features array<double>, labels array<double>, target double"
)
def csv_load_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a table of numeric rows and quarantine data that cannot be parsed."""
    return load_typed_rows(
        table(spark, data_dir, "csv_lines"), make_output_path(spark, "typed-uploads")
    )


@with_output_schema("dataset_id bigint, pos int, feature string, n_train bigint")
def csv_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five features by F-test for each uploaded train/test pair."""
    lines_df = table(spark, data_dir, "csv_lines")
    return select_features_per_upload(
        lines_df, make_output_path(spark, "upload-selection"), size=5
    )


@with_output_schema(
    f"dataset_id bigint, n_features int, n_train bigint, n_test bigint, {METRICS_SCHEMA}"
)
def csv_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on each uploaded train file and evaluate it on the matching test file."""
    return train_per_upload(
        table(spark, data_dir, "csv_lines"), make_output_path(spark, "upload-training")
    )
