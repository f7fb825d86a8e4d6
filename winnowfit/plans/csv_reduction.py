"""Reduce large train and test CSV files to their best features, leaving everything else unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from winnowfit.catalog import DEFAULT_LABEL_COUNT
from winnowfit.functions.numeric import double_array, quoted
from winnowfit.operators.selectors import SelectionSettings
from winnowfit.plans.selection import open_selection_rows, select_feature_sets
from winnowfit.session import run_concurrently
from winnowfit.sources.csv_files import RFC_4180_OPTIONS, InputTable, write_quarantine
from winnowfit.sources.frames import union_all
from winnowfit.sources.samples import Dataset
from winnowfit.sources.storage import VersionedFolder


def reduce_csv_pair(
    train: InputTable,
    test: InputTable,
    output_dir: str,
    size: int,
    method: str = "kbest_f",
    label_count: int = DEFAULT_LABEL_COUNT,
) -> DataFrame:
    """Select features for the last label and write both tables as CSV: the selected features, then all labels.

    Every well-formed row is kept, in input order across the numbered part files, and labels that were
    read as text are unchanged. Returns the same data with columns ``split, row_no, features, labels``.
    """
    dataset = Dataset.from_label_block(train.rows, test.rows, label_count)
    settings = SelectionSettings([method], [size])
    settings.check_sizes(len(dataset.features))
    with VersionedFolder(dataset.spark, output_dir).new_version() as folder:
        write_quarantine({"train": train, "test": test}, folder)
        with open_selection_rows(dataset, settings) as rows:
            (feature_set,) = select_feature_sets(dataset, rows, settings, folder).sets

        def write_split(split: str) -> DataFrame:
            df = dataset.tables()[split]
            labels = list(map(quoted, dataset.labels_of(split)))
            sorted_df = df.orderBy("row_id").select(
                *map(quoted, feature_set.features), *labels
            )
            sorted_df.write.options(**RFC_4180_OPTIONS).csv(
                feature_set.table(folder, split, "csv").path, header=True
            )
            columns = (
                lit(split),
                "row_id",
                double_array(feature_set.features),
                array(*labels),
            )
            return df.select(*columns).toDF("split", "row_no", "features", "labels")

        return union_all(run_concurrently(dataset.spark, write_split, dataset.tables()))
