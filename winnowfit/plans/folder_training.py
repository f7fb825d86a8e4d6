"""Train on all feature sets that an earlier selection run wrote to a folder, using only those files.

For feature set ``S``, such as ``lasso/lasso_top_10``, and algorithm list entry ``E``, the job writes:

- ``S_result/result.E`` and ``S_result/param_E.csv``, whose presence marks the entry as complete;
- ``S_folder_E/``, whose latest version holds the out-of-fold and test predictions.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from winnowfit.errors import summarize_failure
from winnowfit.functions.metrics import SPLIT_METRICS
from winnowfit.operators.regressors import expand_algorithm_codes
from winnowfit.plans.feature_sets import TABLE_FORMATS, FeatureSet
from winnowfit.plans.reports import METRIC_HEADERS, Evaluation
from winnowfit.plans.training import TrainingSettings, load_rows_and_evaluate_models
from winnowfit.session import run_concurrently, make_scratch_path
from winnowfit.sources.frames import create_small_dataframe
from winnowfit.sources.samples import Dataset, read_samples
from winnowfit.sources.storage import Location, VersionedFolder, escape_path_segment

log = logging.getLogger(__name__)

FAILURES_FILE = "training_failures.csv"
_PARAMETERS_HEADER = ("Method", "Features", "Parameters")
_RESULTS_SCHEMA = (
    "method string, set_name string, entry string, algo string, reason string, features array<string>, "
    "n_train bigint, parameters string, result_path string, "
    + ", ".join(f"{name} double" for name in SPLIT_METRICS)
)
_RESULT_COLUMNS = [column.split()[0] for column in _RESULTS_SCHEMA.split(", ")]


@dataclass(frozen=True)
class StoredSet:
    """A feature set's stored train and test tables, named by ``stem`` followed by split and format."""

    method: str
    stem: str
    table_format: str

    @property
    def name(self) -> str:
        return self.stem.removeprefix(f"{escape_path_segment(self.method)}_")

    def path(self, suffix: str) -> str:
        return f"{escape_path_segment(self.method)}/{self.stem}_{suffix}"


def find_stored_sets(folder: Location, methods: Sequence[str]) -> Iterator[StoredSet]:
    """Yield each method's complete train/test pairs. Warn if a method has no train table or a test table is missing."""
    for method in dict.fromkeys(methods):
        file_names = (folder / escape_path_segment(method)).names()
        train_pattern = re.compile(
            rf"({re.escape(escape_path_segment(method))}.*)_train\.({'|'.join(TABLE_FORMATS)})"
        )
        stored_sets = [
            StoredSet(method, *match.groups())
            for match in map(train_pattern.fullmatch, file_names)
            if match
        ]
        if not stored_sets:
            log.warning(
                "skipping %s, which has no train table in %s", method, folder.path
            )
        for stored_set in stored_sets:
            if f"{stored_set.stem}_test.{stored_set.table_format}" in file_names:
                yield stored_set
            else:
                log.warning("skipping %s, which has no test table", stored_set.stem)


def train_from_folder(
    spark: SparkSession,
    selection_dir: str,
    methods: Sequence[str],
    label: str,
    settings: TrainingSettings = TrainingSettings(),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Evaluate every entry of ``settings.algorithms`` on every stored set; a rerun overwrites the results.

    ``selection_dir`` is a selection run's output folder, or one version in it. ``drop`` names the other
    labels. Each set keeps the rows that are complete in its own columns. Returns one row per set, entry
    and algorithm. A failed task has only a ``reason``, is listed in ``FAILURES_FILE`` and does not stop the others.
    """
    root = Location(spark, selection_dir).require("the selection folder")
    folder = VersionedFolder(spark, selection_dir).current() or root
    algos_by_entry = {
        entry: expand_algorithm_codes([entry]) for entry in settings.algorithms
    }

    def train_on_set(stored_set: StoredSet) -> list[dict]:
        try:
            evaluation = _evaluate_stored_set(stored_set, folder, label, settings, drop)
            return list(
                _write_entry_results(
                    stored_set,
                    algos_by_entry,
                    evaluation,
                    folder,
                    settings.prediction_format,
                )
            )
        except Exception as error:
            reason = summarize_failure(error)
        log.warning("training on %s failed: %s", stored_set.stem, reason)
        return [
            _build_task_record(stored_set, entry, algo) | {"reason": reason}
            for entry, algos in algos_by_entry.items()
            for algo in algos
        ]

    records = [
        record
        for set_records in run_concurrently(
            spark, train_on_set, find_stored_sets(folder, methods)
        )
        for record in set_records
    ]
    rows = [tuple(map(record.get, _RESULT_COLUMNS)) for record in records]
    failed_rows = [row[:5] for row, record in zip(rows, records) if "reason" in record]
    (folder / FAILURES_FILE).write_csv(_RESULT_COLUMNS[:5], failed_rows, overwrite=True)
    return create_small_dataframe(spark, rows, _RESULTS_SCHEMA)


def _build_task_record(stored_set: StoredSet, entry: str, algo: str) -> dict:
    return {
        "method": stored_set.method,
        "set_name": stored_set.name,
        "entry": entry,
        "algo": algo,
    }


def _evaluate_stored_set(
    stored_set: StoredSet,
    folder: Location,
    label: str,
    settings: TrainingSettings,
    drop: Sequence[str],
) -> Evaluation:
    paths = [
        (folder / stored_set.path(f"{split}.{stored_set.table_format}")).path
        for split in ("train", "test")
    ]
    dataset = Dataset.from_label_name(
        *(read_samples(folder.spark, path) for path in paths), label, drop
    )
    models = settings.models(
        [FeatureSet(stored_set.method, stored_set.name, dataset.features)]
    )
    scratch_dir = Location(folder.spark, make_scratch_path(folder.spark, "training"))
    parquet_settings = replace(settings, prediction_format="parquet")
    evaluation = load_rows_and_evaluate_models(
        dataset, models, parquet_settings, scratch_dir, keep_going=True
    )
    scratch_dir.remove_at_exit()
    return evaluation


def _write_entry_results(
    stored_set: StoredSet,
    algos_by_entry: dict[str, list[str]],
    evaluation: Evaluation,
    folder: Location,
    prediction_format: str,
) -> Iterator[dict]:
    """Write the output files for each entry whose algorithms all succeeded. The result file is written last."""
    outcomes = {outcome.model.algo: outcome for outcome in evaluation.outcomes}
    scores = {row.algo: row for row in evaluation.results.collect()}
    for entry, algos in algos_by_entry.items():
        failures = {
            algo: outcomes[algo].failure for algo in algos if outcomes[algo].failure
        }
        if failures:
            default_reason = f"{', '.join(failures)} failed in the same entry"
            yield from (
                _build_task_record(stored_set, entry, algo)
                | {"reason": failures.get(algo, default_reason)}
                for algo in algos
            )
            continue
        escaped_entry = escape_path_segment(entry)
        with VersionedFolder(
            folder.spark, (folder / stored_set.path(f"folder_{escaped_entry}")).path
        ).new_version() as version:
            writer = evaluation.predictions.filter(
                col("algo").isin(algos)
            ).write.partitionBy("algo", "split")
            writer.save((version / "predictions").path, prediction_format, header=True)
        parameters = {algo: json.dumps(outcomes[algo].params) for algo in algos}
        metrics = {
            algo: {metric: scores[algo][metric] for metric in SPLIT_METRICS}
            for algo in algos
        }
        csv_rows = [(algo, stored_set.name, parameters[algo]) for algo in algos]
        (folder / stored_set.path(f"result/param_{escaped_entry}.csv")).write_csv(
            _PARAMETERS_HEADER, csv_rows, overwrite=True
        )
        csv_rows = [
            (f"{algo}_{stored_set.name}", *metrics[algo].values()) for algo in algos
        ]
        result_path = stored_set.path(f"result/result.{escaped_entry}")
        (folder / result_path).write_csv(
            ("Name", *METRIC_HEADERS), csv_rows, overwrite=True
        )
        for algo in algos:
            training_fields = {
                "features": outcomes[algo].model.feature_set.features,
                "n_train": scores[algo].n_tr,
            }
            output_fields = {"parameters": parameters[algo], "result_path": result_path}
            yield _build_task_record(
                stored_set, entry, algo
            ) | training_fields | output_fields | metrics[algo]
