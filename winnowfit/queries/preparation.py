"""Queries that profile sample tables and prepare them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from winnowfit.catalog import DEFAULT_LABEL_COUNT
from winnowfit.operators.folds import assign_folds
from winnowfit.operators.profiling import profile_missing_values, compute_approx_profile
from winnowfit.operators.scaling import Scaler, compute_scaler_statistics
from winnowfit.plans.diagnostics import compute_pairwise_correlations
from winnowfit.plans.stored_sets import validate_feature_lists, project_stored_sets
from winnowfit.queries.common import (
    NARROW_TABLES,
    WIDE_TABLES,
    with_output_schema,
    table,
    load_dataset,
    train_only,
)
from winnowfit.session import make_output_path
from winnowfit.sources.frames import union_all
from winnowfit.sources.samples import split_feature_and_label_names
from winnowfit.sources.storage import Location


@with_output_schema(
    "split string, column_name string, kind string, n_rows bigint, n_null bigint, n_nan bigint, "
    "n_infinite bigint, first_bad_row_id bigint, is_constant boolean"
)
def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per column in both wide tables, and flag constant columns."""

    def profile_split(split: str, table_name: str) -> DataFrame:
        df = table(spark, data_dir, table_name)
        features, labels = split_feature_and_label_names(df, DEFAULT_LABEL_COUNT)
        kind = when(col("ordinal") < len(features), "feature").otherwise("label")
        metadata_columns = {
            "split": lit(split),
            "column_name": col("feature"),
            "kind": kind,
        }
        return profile_missing_values(df, features + labels).withColumns(
            metadata_columns
        )

    return union_all(map(profile_split, ("train", "test"), WIDE_TABLES))


@with_output_schema(
    "feature string, n bigint, min_value double, max_value double, n_distinct bigint, "
    "p25 double, p50 double, p75 double"
)
def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and distinct counts to distinguish discrete from continuous features."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    return compute_approx_profile(dataset.train, dataset.features)


@with_output_schema("feature_a string, feature_b string, r double, n bigint")
def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations in the wide training table to identify redundant features."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    return compute_pairwise_correlations(dataset.train, dataset.features)


@with_output_schema("feature string, n bigint, mean double, std double, scale double")
def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide training table's feature means and standard deviations for scaling other tables."""
    dataset = train_only(spark, data_dir, WIDE_TABLES)
    statistics = compute_scaler_statistics(dataset.train, dataset.features)
    return Location(spark, make_output_path(spark, "scaler")).write_table(statistics)


@with_output_schema("row_id bigint, scaled array<double>, hl_10 double")
def scaler_apply_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the test samples using statistics from the training samples only."""
    dataset = load_dataset(spark, data_dir, NARROW_TABLES)
    scaler = Scaler.from_statistics(
        compute_scaler_statistics(dataset.train, dataset.features)
    )
    return dataset.test.withColumn("scaled", scaler.scaled())


@with_output_schema("row_id bigint, cv_fold int, tuning_fold int")
def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a balanced, shuffled validation fold and a contiguous tuning fold."""
    return assign_folds(table(spark, data_dir, NARROW_TABLES[0]))


@with_output_schema(
    "method string, set_name string, n_features int, n_missing int, first_missing array<string>, "
    "not_in_test array<string>, usable boolean"
)
def feature_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the curated feature sets against the sample tables and report missing features."""
    feature_lists = table(spark, data_dir, "feature_lists")
    return validate_feature_lists(
        feature_lists, load_dataset(spark, data_dir, NARROW_TABLES)
    )


@with_output_schema(
    "method string, set_name string, split string, row_id bigint, "
    "features array<double>, labels array<double>"
)
def feature_set_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write projected train and test tables for each curated feature set, and return their rows."""
    feature_lists = table(spark, data_dir, "feature_lists")
    dataset = load_dataset(spark, data_dir, NARROW_TABLES)
    return project_stored_sets(
        feature_lists, dataset, make_output_path(spark, "projected-sets")
    )
