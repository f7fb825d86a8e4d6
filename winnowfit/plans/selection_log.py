"""Jobs that process the feature selection log: ``run_id, method, set_name, pos, feature``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
    when,
)

from winnowfit.sources.storage import VersionedFolder

SET_KEY_COLUMNS = ["run_id", "method", "set_name"]


def _get_distinct_set_features(log_df: DataFrame) -> DataFrame:
    """Return one row per feature set and distinct non-null feature."""
    return (
        log_df.select(*SET_KEY_COLUMNS, "feature").dropna(subset="feature").distinct()
    )


def _collect_sorted_structs(*columns: Column | str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def export_documents(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON line per run, with a nested ``document`` map of method -> set name -> features.

    Returns the written rows, with ``document`` serialised as a JSON string.
    """
    feature_sets = (
        log_df.dropna(subset="feature")
        .distinct()
        .groupBy(*SET_KEY_COLUMNS)
        .agg(_collect_sorted_structs("pos", "feature")["feature"].alias("features"))
    )
    methods = feature_sets.groupBy("run_id", "method").agg(
        _collect_sorted_structs("set_name", "features").alias("sets"),
        F.sum(size("features")).alias("n_entries"),
    )
    sets_by_method = map_from_entries(_collect_sorted_structs("method", "sets"))
    documents = methods.groupBy("run_id").agg(
        transform_values(
            sets_by_method, lambda _, entries: map_from_entries(entries)
        ).alias("document"),
        count("*").alias("n_methods"),
        F.sum(size("sets")).alias("n_sets"),
        F.sum("n_entries").alias("n_entries"),
    )
    with VersionedFolder(log_df.sparkSession, output_dir).new_version() as folder:
        documents.write.json((folder / "documents").path)
    stored_documents = log_df.sparkSession.read.json(
        (folder / "documents").path, documents.schema
    )
    return stored_documents.withColumn("document", to_json("document"))


def compute_method_agreement(log_df: DataFrame) -> DataFrame:
    """Compute Jaccard similarity per set name and method pair, over the runs that have both sets.

    Features are first counted by the combination of methods that selected them. Methods are then
    compared on this small aggregate, which avoids a self-join of the log.
    """
    patterns = (
        _get_distinct_set_features(log_df)
        .groupBy("run_id", "set_name", "feature")
        .agg(sort_array(collect_list("method")).alias("chosen_by"))
        .groupBy("run_id", "set_name", "chosen_by")
        .count()
        .groupBy("run_id", "set_name")
        .agg(collect_list(struct("chosen_by", "count")).alias("patterns"))
        .withColumn(
            "methods", sort_array(array_distinct(flatten("patterns.chosen_by")))
        )
    )

    def count_selected_by_at_least(min_methods: int) -> Column:
        def count_matching_features(pattern: Column) -> Column:
            matching_methods = array_intersect(
                pattern["chosen_by"], array("method_a", "method_b")
            )
            return when(
                size(matching_methods) >= min_methods, pattern["count"]
            ).otherwise(0)

        return aggregate(
            "patterns",
            lit(0).cast("long"),
            lambda acc, pattern: acc + count_matching_features(pattern),
        )

    later_methods = F.filter("methods", lambda method: method > col("method_a"))
    return (
        patterns.withColumn("method_a", explode("methods"))
        .withColumn("method_b", explode(later_methods))
        .withColumn(
            "jaccard", count_selected_by_at_least(2) / count_selected_by_at_least(1)
        )
        .groupBy("set_name", "method_a", "method_b")
        .agg(
            count("*").alias("n_runs"),
            avg("jaccard").alias("mean_jaccard"),
            count_if(col("jaccard") == 1).alias("n_identical"),
            count_if(col("jaccard") == 0).alias("n_disjoint"),
        )
    )


def get_most_selected_features(
    log_df: DataFrame, requests: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each dataset's most selected features, with the ``share`` of its sets that contain each."""
    run_datasets = requests.select("run_id", "dataset_id").dropna()
    set_features = _get_distinct_set_features(log_df)
    set_counts = (
        set_features.groupBy("run_id")
        .agg(count_distinct("method", "set_name").alias("sets"))
        .join(run_datasets, "run_id")
        .groupBy("dataset_id")
        .agg(F.sum("sets").alias("all_sets"))
    )
    rank_window = Window.partitionBy("dataset_id").orderBy(
        desc("n_sets"), desc("n_methods"), "feature"
    )
    return (
        set_features.groupBy("run_id", "method", "feature")
        .count()
        .join(run_datasets, "run_id")
        .groupBy("dataset_id", "feature")
        .agg(
            F.sum("count").alias("n_sets"), count_distinct("method").alias("n_methods")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(set_counts, "dataset_id")
        .withColumn("share", col("n_sets") / col("all_sets"))
        .drop("all_sets")
    )
