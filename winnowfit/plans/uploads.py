"""Batch jobs over all uploaded CSV pairs: loading, feature selection and training."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from winnowfit.catalog import DEFAULT_LABEL_COUNT
from winnowfit.functions.metrics import error_metrics
from winnowfit.functions.numeric import pearson, weighted_sum
from winnowfit.functions.ranking import TIE_TOLERANCE, with_rank
from winnowfit.functions.text import first_matching_check, drop_last, take_last
from winnowfit.operators.grouped_ridge import fit_ridge_per_key
from winnowfit.operators.profiling import cells
from winnowfit.operators.skew import salted_join
from winnowfit.sources.storage import Location, VersionedFolder
from winnowfit.sources.uploads import (
    FILE,
    ROLES,
    StagedUploads,
    align_columns,
    stage_uploads,
)

log = logging.getLogger(__name__)

_MIN_SELECTION_ROWS = 3


def _last(values: Column | str) -> Column:
    return try_element_at(values, lit(-1))


def load_typed_rows(
    lines: DataFrame, output_dir: str, label_count: int = DEFAULT_LABEL_COUNT
) -> DataFrame:
    """Stage the uploads as numeric rows, and return them split into ``features`` and ``labels``."""
    with VersionedFolder(lines.sparkSession, output_dir).new_version() as folder:
        staged = stage_uploads(lines, folder, min_columns=label_count + 1)
    return staged.rows.select(
        *FILE,
        "row_no",
        drop_last("values", label_count).alias("features"),
        take_last("values", label_count).alias("labels"),
        _last("values").alias("target"),
    )


def _validate_datasets(
    datasets: DataFrame, checks: dict[str, Column], folder: Location
) -> DataFrame:
    """Report each dataset's ``rejection`` reason and dropped features, and return the valid datasets."""
    missing_file_reason = first_matching_check(
        {f"missing_{role}_file": isnull(f"{role}_names") for role in ROLES}
    )
    rejection_reason = coalesce(
        missing_file_reason, "file_problem", first_matching_check(checks)
    )
    report = (folder / "datasets").write_table(
        datasets.withColumn("rejection", rejection_reason)
    )
    rejected_count, mismatch_count = report.agg(
        count("rejection"), count_if("features_differ")
    ).first()
    if rejected_count or mismatch_count:
        log.warning(
            "%d datasets are rejected, and in %d the train and test features differ; see %s",
            rejected_count,
            mismatch_count,
            (folder / "datasets").path,
        )
    return report.filter(isnull("rejection"))


def select_features_per_upload(
    lines: DataFrame, output_dir: str, size: int, label_count: int = DEFAULT_LABEL_COUNT
) -> DataFrame:
    """Select each upload's top ``size`` features by F-test against its last label.

    Writes and returns the feature summary. The reduced CSVs are written to ``reduced_csv``, with
    one folder per dataset and role.
    """
    with VersionedFolder(lines.sparkSession, output_dir).new_version() as folder:
        staged = stage_uploads(lines, folder, min_columns=label_count + 1)
        checks = {
            "too_few_features": F.size("common") < size,
            "too_few_rows": col("n_train") < _MIN_SELECTION_ROWS,
        }
        datasets = _validate_datasets(
            align_columns(staged.datasets(), label_count), checks, folder
        )
        candidates = datasets.select(
            "dataset_id",
            "n_train",
            "train_only",
            posexplode("train_features").alias("ordinal", "feature"),
        ).filter(~array_contains("train_only", col("feature")))
        correlations = (
            cells(
                staged.rows.filter("role = 'train'"),
                "values",
                "dataset_id",
                _last("values").alias("y"),
            )
            .groupBy("dataset_id", "ordinal")
            .agg(pearson("value", "y").alias("r"))
            .join(candidates, ["dataset_id", "ordinal"])
        )
        ranked = with_rank(
            correlations, F.abs("r"), ["dataset_id"], absolute=TIE_TOLERANCE
        )
        selected_features = ranked.filter(col("rank") <= size).select(
            "dataset_id",
            lit("kbest_f").alias("method"),
            lit(f"top_{size}").alias("set"),
            row_number()
            .over(Window.partitionBy("dataset_id").orderBy("ordinal"))
            .alias("pos"),
            "feature",
            "n_train",
        )
        summary = (folder / "feature_summary").write_table(selected_features)
        staged.export(
            _get_reduced_columns(staged, summary, label_count), folder / "reduced_csv"
        )
    return summary


def _get_reduced_columns(
    staged: StagedUploads, summary: DataFrame, label_count: int
) -> DataFrame:
    ordered_features = sort_array(collect_list(struct("pos", "feature")))["feature"]
    return (
        summary.groupBy("dataset_id")
        .agg(ordered_features.alias("chosen"))
        .join(staged.files.filter(col("role").isin(*ROLES)), "dataset_id")
        .select(
            *FILE, concat("chosen", take_last("names", label_count)).alias("columns")
        )
    )


def train_per_upload(
    lines: DataFrame, output_dir: str, label_count: int = DEFAULT_LABEL_COUNT
) -> DataFrame:
    """Fit a ridge model for each upload's last label and score it on the upload's test file.

    Writes the models, test predictions and results, and returns the results.
    """
    with VersionedFolder(lines.sparkSession, output_dir).new_version() as folder:
        staged = stage_uploads(lines, folder, min_columns=2)
        aligned = align_columns(staged.datasets(), label_count).withColumns(
            {
                "features": array_intersect("train_features", "test_names"),
                "target": _last("train_names"),
            }
        )
        checks = {
            "no_features": F.size("features") == 0,
            "target_not_in_test": ~array_contains("test_names", col("target")),
            "no_rows": least("n_train", "n_test") == 0,
        }
        datasets = _validate_datasets(aligned, checks, folder)
        columns = array_append("features", col("target")).alias("columns")
        rows = staged.project(
            datasets.select(
                "dataset_id", explode(lit(list(ROLES))).alias("role"), columns
            )
        )

        (max_values,) = staged.rows.agg(
            F.max((col("row_no") + 1) * F.size("values"))
        ).first()
        fitted = fit_ridge_per_key(
            rows.filter("role = 'train'"), "dataset_id", max_values or 0
        )
        models = (folder / "models").write_table(fitted)
        scored = salted_join(
            rows.filter("role = 'test'"), models, ["dataset_id"], "chunk"
        ).select(
            "dataset_id",
            col("row_no").alias("ID"),
            weighted_sum(drop_last("values", 1), "weights", col("intercept")).alias(
                "pred"
            ),
            _last("values").alias("true"),
        )
        predictions = (folder / "predictions").write_table(scored)
        results = (
            predictions.withColumnsRenamed({"pred": "y_pred", "true": "y_true"})
            .groupBy("dataset_id")
            .agg(*error_metrics())
            .withColumnRenamed("n", "n_test")
            .join(
                datasets.select(
                    "dataset_id", F.size("features").alias("n_features"), "n_train"
                ),
                "dataset_id",
            )
        )
        return (folder / "results").write_table(results)
