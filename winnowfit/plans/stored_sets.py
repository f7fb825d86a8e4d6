"""Jobs that process manually curated feature sets, stored as ``method, set_name, pos, feature``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from winnowfit.functions.numeric import double_array
from winnowfit.functions.text import name_at
from winnowfit.plans.feature_sets import (
    FeatureSet,
    write_set_summaries,
    write_set_tables,
)
from winnowfit.plans.many_problems import evaluate_problems
from winnowfit.plans.reports import Evaluation
from winnowfit.sources.frames import collect_at_most, union_all
from winnowfit.sources.samples import Dataset, split_feature_and_label_names
from winnowfit.sources.storage import Location, VersionedFolder

log = logging.getLogger(__name__)

MAX_SETS = 10_000
_MISSING_NAMES_SHOWN = 5


def validate_feature_lists(feature_lists: DataFrame, dataset: Dataset) -> DataFrame:
    """Report each set's ``features`` found in both tables, its missing features and a ``usable`` flag."""
    in_train = col("feature").isin(
        *split_feature_and_label_names(dataset.train, len(dataset.labels))[0]
    )
    in_both = col("feature").isin(*dataset.features)

    def collect_ordered_features(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("pos", "feature"))))[
            "feature"
        ]

    return (
        feature_lists.groupBy("method", "set_name", "feature")
        .agg(F.min("pos").alias("pos"))
        .groupBy("method", "set_name")
        .agg(
            count("feature").alias("n_features"),
            count_if(~in_train).alias("n_missing"),
            F.slice(collect_ordered_features(~in_train), 1, _MISSING_NAMES_SHOWN).alias(
                "first_missing"
            ),
            collect_ordered_features(in_train & ~in_both).alias("not_in_test"),
            collect_ordered_features(in_both).alias("features"),
        )
        .withColumn("usable", (col("n_missing") == 0) & (size("features") > 0))
    )


def _get_usable_sets(
    feature_lists: DataFrame, dataset: Dataset, folder: Location
) -> list[FeatureSet]:
    """The sets to work on. The others are reported in ``skipped_sets.csv``."""
    feature_sets, skipped = [], []
    for row in sorted(
        collect_at_most(
            validate_feature_lists(feature_lists, dataset), MAX_SETS, "feature sets"
        )
    ):
        if not row.usable:
            reason = (
                f"unknown features {row.first_missing}"
                if row.n_missing
                else "no feature in both tables"
            )
            log.warning("skipping the set %s/%s: %s", row.method, row.set_name, reason)
            skipped.append((row.method, row.set_name, reason))
            continue
        if row.not_in_test:
            log.warning(
                "the test table lacks %s of %s/%s",
                row.not_in_test,
                row.method,
                row.set_name,
            )
        feature_sets.append(FeatureSet(row.method, row.set_name, tuple(row.features)))
    (folder / "skipped_sets.csv").write_csv(("method", "set", "reason"), skipped)
    write_set_summaries(feature_sets, folder)
    return feature_sets


def project_stored_sets(
    feature_lists: DataFrame, dataset: Dataset, output_dir: str
) -> DataFrame:
    """Write projected train and test tables for every usable feature set.

    Returns the same data as one DataFrame: ``method, set_name, split, row_id, features, labels``.
    Computing it takes one scan per input and no shuffle, regardless of the number of sets.
    """
    with VersionedFolder(dataset.spark, output_dir).new_version() as folder:
        feature_sets = _get_usable_sets(feature_lists, dataset, folder)
        write_set_tables(dataset, feature_sets, folder)

    values_by_set = array(
        *(double_array(feature_set.features) for feature_set in feature_sets)
    ).cast("array<array<double>>")
    projected = union_all(
        table.select(
            lit(role).alias("split"),
            "row_id",
            double_array(dataset.labels).alias("labels"),
            posexplode(values_by_set).alias("place", "features"),
        )
        for role, table in dataset.tables().items()
    )
    return projected.select(
        name_at([feature_set.method for feature_set in feature_sets], "place").alias(
            "method"
        ),
        name_at([feature_set.name for feature_set in feature_sets], "place").alias(
            "set_name"
        ),
        "split",
        "row_id",
        "features",
        "labels",
    )


def train_stored_sets(
    feature_lists: DataFrame,
    dataset: Dataset,
    algorithms: Sequence[str],
    output_dir: str,
) -> Evaluation:
    """Evaluate linear algorithms on each usable set, using rows with no missing values in its features."""
    with VersionedFolder(dataset.spark, output_dir).new_version() as folder:
        problems = [
            (feature_set, dataset.target)
            for feature_set in _get_usable_sets(feature_lists, dataset, folder)
        ]
        return evaluate_problems(dataset, problems, algorithms, folder)
