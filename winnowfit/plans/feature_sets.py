"""Feature sets and their output files."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from winnowfit.errors import InvalidInput
from winnowfit.functions.numeric import quoted
from winnowfit.session import run_concurrently
from winnowfit.sources.csv_files import RFC_4180_OPTIONS
from winnowfit.sources.samples import Dataset
from winnowfit.sources.storage import Location, escape_path_segment

SETS_FILE = "feature_sets.json"
TABLE_FORMATS = ("parquet", "csv")


def validate_table_format(table_format: str) -> None:
    if table_format not in TABLE_FORMATS:
        raise InvalidInput(
            f"the format must be one of {TABLE_FORMATS}, not {table_format!r}"
        )


@dataclass(frozen=True)
class FeatureSet:
    """An ordered set of features, with its selection ``method`` and a name such as ``top_10``."""

    method: str
    name: str
    features: tuple[str, ...]

    def table(
        self, folder: Location, split: str, table_format: str = "parquet"
    ) -> Location:
        """Return the location of the set's ``train`` or ``test`` table under an output folder."""
        file_name = escape_path_segment(
            f"{self.method}_{self.name}_{split}.{table_format}"
        )
        return folder / escape_path_segment(self.method) / file_name


def write_set_summaries(feature_sets: Sequence[FeatureSet], folder: Location) -> None:
    """Write one ``method, set, feature`` CSV per method and one JSON file listing all feature sets."""
    sets_by_method: dict[str, dict[str, Sequence[str]]] = defaultdict(dict)
    for feature_set in feature_sets:
        sets_by_method[feature_set.method][feature_set.name] = feature_set.features
    for method, method_sets in sets_by_method.items():
        rows = [
            (method, name, feature)
            for name, features in method_sets.items()
            for feature in features
        ]
        summary_file = (
            folder
            / escape_path_segment(method)
            / escape_path_segment(f"{method}_feature_sets.csv")
        )
        summary_file.write_csv(("method", "set", "feature"), rows)
    (folder / SETS_FILE).write_bytes(
        json.dumps(sets_by_method, indent=2, ensure_ascii=False).encode()
    )


def read_set_summaries(folder: Location) -> list[FeatureSet]:
    json_text = (
        folder.spark.read.text((folder / SETS_FILE).path, wholetext=True).first().value
    )
    return [
        FeatureSet(method, name, tuple(features))
        for method, method_sets in json.loads(json_text).items()
        for name, features in method_sets.items()
    ]


def write_set_tables(
    dataset: Dataset,
    feature_sets: Sequence[FeatureSet],
    folder: Location,
    table_format: str = "parquet",
) -> None:
    """Write a train and a test table per feature set: ``row_id``, the unscaled features, then all labels.

    Every input row is kept. Each write is a projection that reads only the columns it needs.
    """
    tables = dataset.tables()

    def write_table(job: tuple[FeatureSet, str]) -> None:
        feature_set, split = job
        columns = ("row_id", *feature_set.features, *dataset.labels_of(split))
        writer = (
            tables[split]
            .selectExpr(*map(quoted, columns))
            .write.options(header=True, **RFC_4180_OPTIONS)
        )
        writer.save(feature_set.table(folder, split, table_format).path, table_format)

    run_concurrently(dataset.spark, write_table, product(feature_sets, tables))
