"""Run multiple regression problems, each with its own row filter, using shared scans of one table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from winnowfit.catalog import DEFAULT_FOLDS
from winnowfit.errors import MIN_TRAINING_ROWS, InvalidInput
from winnowfit.operators.blocks import HOLDOUT, Block
from winnowfit.operators.folds import hashed_fold
from winnowfit.operators.moments import ColumnSummary
from winnowfit.operators.regressors import LINEAR_LEARNER, get_regressor
from winnowfit.operators.regressors.linear import RegressionProblem, predict_problems
from winnowfit.operators.rows import scan_unfiltered
from winnowfit.operators.selectors.order import most_correlated
from winnowfit.plans.feature_sets import FeatureSet
from winnowfit.plans.reports import (
    Evaluation,
    Model,
    ModelOutcome,
    write_predictions,
    write_reports,
)
from winnowfit.plans.training import ALL_FEATURES_SET_NAME
from winnowfit.sources.frames import create_small_dataframe
from winnowfit.sources.samples import Dataset
from winnowfit.sources.storage import Location, VersionedFolder


def evaluate_problems(
    dataset: Dataset,
    problems: Sequence[tuple[FeatureSet, str]],
    algorithms: Sequence[str],
    folder: Location,
    n_folds: int = DEFAULT_FOLDS,
) -> Evaluation:
    """Evaluate linear algorithms on (feature set, target) pairs without scaling, and write the reports."""
    if any(get_regressor(algo).learner is not LINEAR_LEARNER for algo in algorithms):
        raise InvalidInput(
            f"only linear algorithms can share scans, not all of {list(algorithms)}"
        )
    if not problems:
        return write_reports([], folder)
    columns = list(
        dict.fromkeys(
            column
            for feature_set, target in problems
            for column in (*feature_set.features, target)
        )
    )
    predictions_df, fitted_problems = predict_problems(
        train_rows := scan_unfiltered(
            dataset.train, columns, hashed_fold(n_folds), n_folds
        ),
        train_rows.followed_by(scan_unfiltered(dataset.test, columns, HOLDOUT)),
        [
            RegressionProblem(
                tuple(map(columns.index, feature_set.features)), columns.index(target)
            )
            for feature_set, target in problems
        ],
        [get_regressor(algo).trial(()) for algo in algorithms],
    )
    models = [
        Model(feature_set, algo) for feature_set, _ in problems for algo in algorithms
    ]
    path = write_predictions(predictions_df, models, folder, "linear")
    outcomes = [
        (
            ModelOutcome(
                model, get_regressor(model.algo).defaults, predictions_path=path
            )
            if model_idx // len(algorithms) in fitted_problems
            else ModelOutcome(
                model, failure=f"fewer than {MIN_TRAINING_ROWS} usable training rows"
            )
        )
        for model_idx, model in enumerate(models)
    ]
    return write_reports(outcomes, folder)


def evaluate_every_label(
    dataset: Dataset, algorithms: Sequence[str], output_dir: str
) -> Evaluation:
    """Evaluate the algorithms with each label as the target. Each model's ``set_name`` is its label."""
    problems = [
        (FeatureSet(ALL_FEATURES_SET_NAME, label, dataset.features), label)
        for label in dataset.labels
    ]
    with VersionedFolder(dataset.spark, output_dir).new_version() as folder:
        return evaluate_problems(dataset, problems, algorithms, folder)


def select_for_every_label(dataset: Dataset, size: int) -> DataFrame:
    """Return each label's top ``size`` features by F-test as ``label, rank, feature, f_score, n``."""
    n_features = len(dataset.features)
    problems = [
        RegressionProblem(tuple(range(n_features)), n_features + label_idx)
        for label_idx in range(len(dataset.labels))
    ]

    def summarize_block(block: Block) -> Iterator[tuple[int, ColumnSummary]]:
        views = enumerate(problem.view(block) for problem in problems)
        return ((label_idx, view.summary()) for label_idx, view in views if len(view))

    def rank_features(label: str, summary: ColumnSummary) -> Iterator[tuple]:
        scores = summary.f_scores()
        for rank, feature_idx in enumerate(most_correlated(summary)[:size], start=1):
            yield label, rank, dataset.features[feature_idx], scores[
                feature_idx
            ], summary.count

    rows = scan_unfiltered(dataset.train, [*dataset.features, *dataset.labels])
    summaries = rows.totals(
        summarize_block, len(problems) * ColumnSummary.size(n_features)
    ).items()
    usable_summaries = (
        (dataset.labels[label_idx], summary)
        for label_idx, summary in summaries
        if summary.count >= MIN_TRAINING_ROWS
    )
    schema = "label string, rank int, feature string, f_score double, n bigint"
    return create_small_dataframe(
        dataset.spark,
        [row for pair in usable_summaries for row in rank_features(*pair)],
        schema,
    )
