"""Training jobs: scale features, then tune, cross-validate, refit and score regressors."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from winnowfit.catalog import DEFAULT_FOLDS, DEFAULT_SEED, DEFAULT_SET_NAME
from winnowfit.errors import InvalidInput, NothingToFit, summarize_failure
from winnowfit.functions.text import parse_list_entries
from winnowfit.operators.blocks import HOLDOUT
from winnowfit.operators.folds import validate_fold_count
from winnowfit.operators.regressors import (
    LINEAR_LEARNER,
    REGRESSORS,
    choose_trials,
    expand_algorithm_codes,
    get_regressor,
)
from winnowfit.operators.regressors.base import Learner
from winnowfit.operators.rows import SparkRows, open_rows, scan_rows
from winnowfit.operators.selectors import SelectionSettings
from winnowfit.plans.feature_sets import FeatureSet, validate_table_format
from winnowfit.plans.reports import (
    Evaluation,
    Model,
    ModelOutcome,
    write_predictions,
    write_reports,
)
from winnowfit.session import run_concurrently
from winnowfit.sources.csv_files import InputTable, write_quarantine
from winnowfit.sources.frames import collect_at_most
from winnowfit.sources.samples import Dataset, read_pair
from winnowfit.sources.storage import Location, VersionedFolder

log = logging.getLogger(__name__)

ALL_FEATURES_SET_NAME = "all_features"
_MAX_LIST_ENTRIES = 10_000


@dataclass(frozen=True)
class TrainingSettings:
    """The algorithms to evaluate and their training options.

    ``scale`` standardises features using all training rows, before splitting into folds. ``tune`` runs
    a grid search per algorithm on contiguous folds and uses the best parameters for all later fits.
    ``seed`` determines the shuffled folds that all models share for out-of-fold predictions.
    """

    algorithms: Sequence[str] = ("DTR",)
    folds: int = DEFAULT_FOLDS
    tune: bool = False
    scale: bool = False
    seed: int = DEFAULT_SEED
    prediction_format: str = "parquet"

    def __post_init__(self) -> None:
        validate_fold_count(self.folds)
        validate_table_format(self.prediction_format)

    def learner_of(self, algo: str) -> Learner | None:
        return REGRESSORS[algo].learner_for(self.tune) if algo in REGRESSORS else None

    def models(self, feature_sets: Sequence[FeatureSet]) -> list[Model]:
        return [
            Model(feature_set, algo)
            for feature_set in feature_sets
            for algo in expand_algorithm_codes(self.algorithms)
        ]


def open_training_rows(
    dataset: Dataset,
    settings: TrainingSettings,
    selection: SelectionSettings = SelectionSettings(methods=()),
) -> AbstractContextManager[SparkRows]:
    """Open the training rows, prepared for the configured algorithms and any feature selection."""
    learners = set(
        map(settings.learner_of, expand_algorithm_codes(settings.algorithms))
    ) - {None}
    needs_shuffle = selection.is_iterative or bool(learners - {LINEAR_LEARNER})
    return open_rows(
        dataset,
        settings.folds,
        settings.seed,
        needs_shuffle,
        selection.needs_moments or LINEAR_LEARNER in learners,
    )


def evaluate_models(
    dataset: Dataset,
    rows: SparkRows,
    models: Sequence[Model],
    settings: TrainingSettings,
    folder: Location,
    keep_going: bool = False,
) -> Evaluation:
    """Generate out-of-fold and test predictions for every model, and write all reports.

    All linear models run in one batch to share passes over the data. Other models are batched by
    learner and features, which limits the data shuffled or sent to tasks at a time and fits
    identical feature sets only once. With ``keep_going``, a failed batch is retried one model at
    a time, and only the models that fail individually are recorded as failed.
    """
    train_rows = (
        rows.once("standardized", rows.standardized) if settings.scale else rows
    )
    scoring_rows = train_rows.followed_by(
        scan_rows(dataset.test, dataset.features, dataset.target, HOLDOUT)
    )
    feature_indices = {name: index for index, name in enumerate(dataset.features)}

    def fit_and_write_predictions(
        batch: Sequence[Model], batch_id: str
    ) -> list[ModelOutcome]:
        model_specs = [
            (
                get_regressor(m.algo),
                [feature_indices[f] for f in m.feature_set.features],
            )
            for m in batch
        ]
        learner = settings.learner_of(batch[0].algo)
        trials, searches = zip(
            *choose_trials(train_rows, learner, model_specs, settings.tune)
        )
        predictions = learner.predictions(train_rows, scoring_rows, trials)
        path = write_predictions(
            predictions, batch, folder, batch_id, settings.prediction_format
        )
        return [
            ModelOutcome(m, t.record, s, path)
            for m, t, s in zip(batch, trials, searches)
        ]

    def run_batch(batch: Sequence[Model], batch_id: str) -> list[ModelOutcome]:
        try:
            return fit_and_write_predictions(batch, batch_id)
        except Exception as error:
            if not keep_going:
                raise
            reason = summarize_failure(error)
        if len(batch) > 1:
            return [
                run_batch([model], f"{batch_id}-{index}")[0]
                for index, model in enumerate(batch)
            ]
        log.warning("the model %s failed: %s", "/".join(batch[0].key), reason)
        return [ModelOutcome(batch[0], failure=reason)]

    batches = defaultdict(list)
    for model in models:
        learner = settings.learner_of(model.algo)
        batches[
            learner, None if learner is LINEAR_LEARNER else model.feature_set.features
        ].append(model)
    jobs = [(batch, f"b{index}") for index, batch in enumerate(batches.values())]
    outcomes_by_batch = run_concurrently(
        dataset.spark, lambda job: run_batch(*job), jobs
    )
    return write_reports(
        [outcome for outcomes in outcomes_by_batch for outcome in outcomes],
        folder,
        settings.prediction_format,
    )


def load_rows_and_evaluate_models(
    dataset: Dataset,
    models: Sequence[Model],
    settings: TrainingSettings,
    folder: Location,
    keep_going: bool = False,
) -> Evaluation:
    """Load rows and run ``evaluate_models``. With ``keep_going``, insufficient data marks all models failed."""
    try:
        with open_training_rows(dataset, settings) as rows:
            return evaluate_models(dataset, rows, models, settings, folder, keep_going)
    except NothingToFit as error:
        if not keep_going:
            raise
        return write_reports(
            [ModelOutcome(model, failure=summarize_failure(error)) for model in models],
            folder,
        )


def train_algorithms(
    dataset: Dataset,
    settings: TrainingSettings,
    output_dir: str,
    set_name: str = DEFAULT_SET_NAME,
    keep_going: bool = False,
    inputs: Mapping[str, InputTable] | None = None,
) -> Evaluation:
    """Evaluate algorithms on all features of one train/test pair.

    With ``keep_going``, an unknown code or a failing algorithm is recorded with its reason, and
    the others still run. Otherwise, the job fails on the first error. Malformed lines from
    ``inputs``, the dataset's source tables, are quarantined alongside the results.
    """
    models = settings.models(
        [FeatureSet(ALL_FEATURES_SET_NAME, set_name, dataset.features)]
    )
    if not keep_going:
        for model in models:
            get_regressor(model.algo)
    with VersionedFolder(dataset.spark, output_dir).new_version() as folder:
        write_quarantine(inputs or {}, folder)
        return load_rows_and_evaluate_models(
            dataset, models, settings, folder, keep_going
        )


def run_training(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    label: str,
    settings: TrainingSettings = TrainingSettings(),
    drop: Sequence[str] = (),
    set_name: str = DEFAULT_SET_NAME,
    keep_going: bool = False,
) -> Evaluation:
    """Read the train and test tables and run ``train_algorithms``. ``drop`` lists non-feature
    columns, such as other labels; names missing from a table are ignored."""
    inputs = read_pair(spark, train_path, test_path)
    dataset = Dataset.from_label_name(
        inputs["train"].rows, inputs["test"].rows, label, drop
    )
    return train_algorithms(dataset, settings, output_dir, set_name, keep_going, inputs)


def _parse_list_entries(contents: DataFrame) -> list[str]:
    entries = contents.select(explode(parse_list_entries(contents.columns[0])))
    return [
        entry
        for (entry,) in collect_at_most(entries, _MAX_LIST_ENTRIES, "list entries")
    ]


def read_algorithm_list(spark: SparkSession, path: str) -> list[str]:
    """Read algorithm codes from a text file with one code per line, ignoring ``#`` comments."""
    return _parse_list_entries(
        spark.read.text(Location(spark, path).require("the algorithm list").path)
    )


def get_stored_algorithm_list(algorithm_lists: DataFrame, name: str) -> list[str]:
    """Return the entries of the named list from a table with the columns ``list_name, content``."""
    contents = algorithm_lists.filter(col("list_name") == name).select("content")
    if contents.isEmpty():
        raise InvalidInput(f"there is no algorithm list named {name!r}")
    return _parse_list_entries(contents)
