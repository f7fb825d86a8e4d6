"""CLI for feature selection, regressor training, benchmarking, and saving and applying the best model."""

from __future__ import annotations

import logging
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from winnowfit.catalog import (
    ALGORITHMS,
    DEFAULT_LABEL_COUNT,
    ALL_ALGORITHMS_KEYWORD,
    METHODS,
)
from winnowfit.errors import InvalidInput
from winnowfit.functions.metrics import SPLIT_METRICS
from winnowfit.operators.selectors import SelectionSettings
from winnowfit.plans.benchmark import run_benchmark
from winnowfit.plans.best_model import score_samples, store_best_model
from winnowfit.plans.feature_sets import TABLE_FORMATS
from winnowfit.plans.folder_training import train_from_folder
from winnowfit.plans.resumable import ResumableBenchmark
from winnowfit.plans.selection import run_selection
from winnowfit.plans.training import TrainingSettings, read_algorithm_list, run_training
from winnowfit.session import build_session
from winnowfit.sources.samples import Dataset, read_pair, read_samples
from winnowfit.sources.storage import Location

log = logging.getLogger(__name__)

EXIT_SOME_MODELS_FAILED, EXIT_BAD_INPUT = 1, 2

Options = dict[str, Any]


def _add_selection_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("selection").add_argument
    add("--label-count", type=int, help="how many trailing columns are labels")
    add("--target", help="the label to select for; by default the last")
    add(
        "--methods",
        dest="selection.methods",
        nargs="+",
        choices=METHODS,
        metavar="KEY",
        help=", ".join(METHODS),
    )
    add(
        "--sizes",
        dest="selection.sizes",
        nargs="+",
        type=int,
        metavar="K",
        help="features per set",
    )
    add(
        "--raw-selection",
        dest="selection.scale",
        action="store_false",
        help="select on unscaled features",
    )
    for field in fields(SelectionSettings):
        if type(field.default) in (int, float):
            flag = "--" + field.name.replace("_", "-")
            arg_type = type(field.default)
            add(
                flag,
                dest=f"selection.{field.name}",
                type=arg_type,
                metavar="N",
                help=f"default {field.default}",
            )


def _add_training_options(parser: ArgumentParser, needs_label: bool) -> None:
    group = parser.add_argument_group("training")
    add = group.add_argument
    add_exclusive = group.add_mutually_exclusive_group().add_argument
    add("--label", required=needs_label, help="the column to predict")
    codes = ", ".join([*ALGORITHMS, ALL_ALGORITHMS_KEYWORD])
    add_exclusive(
        "--algorithms",
        dest="training.algorithms",
        nargs="+",
        metavar="CODE",
        help=codes,
    )
    add_exclusive(
        "--algorithm-list",
        metavar="FILE",
        help="a code per line; an entry that fails does not stop the others",
    )
    add(
        "--folds",
        dest="training.folds",
        type=int,
        metavar="N",
        help="for tuning and out-of-fold predictions",
    )
    add(
        "--tune",
        dest="training.tune",
        action="store_true",
        help="search each algorithm's grid first",
    )
    add(
        "--scale",
        dest="training.scale",
        action="store_true",
        help="train on standardised features",
    )
    add("--prediction-format", dest="training.prediction_format", choices=TABLE_FORMATS)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Omitted options fall back to the library defaults."""
    parser = ArgumentParser(
        "winnowfit", description="Feature selection and regression benchmarks on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    for handler in (select, train, benchmark, train_folder, best_model, score):
        name = handler.__name__.replace("_", "-")
        parsers[handler] = subparsers.add_parser(
            name, help=handler.__doc__, argument_default=SUPPRESS
        )
        parsers[handler].set_defaults(run=handler)
    for handler in (select, train, benchmark, best_model):
        parsers[handler].add_argument(
            "train_path", help="CSV or Parquet, a file or a folder"
        )
        parsers[handler].add_argument("test_path", help="the held-out table")
    parsers[train_folder].add_argument(
        "selection_dir", help="the output of an earlier selection"
    )
    parsers[train_folder].add_argument(
        "--methods", nargs="+", default=METHODS, metavar="KEY", help="by default all"
    )
    parsers[score].add_argument(
        "samples_path", help="the table to predict; it needs no labels"
    )
    parsers[score].add_argument("model_dir", help="the output of best-model")
    for handler in (select, train, benchmark, best_model, score):
        parsers[handler].add_argument(
            "output_dir", help="each run writes a new numbered version here"
        )
    for handler in (select, benchmark, best_model):
        _add_selection_options(parsers[handler])
    for handler in (select, benchmark):
        parsers[handler].add_argument(
            "--table-format", choices=TABLE_FORMATS, help="of the reduced tables"
        )
    for handler in (train, train_folder, benchmark, best_model):
        _add_training_options(
            parsers[handler], needs_label=handler in (train, train_folder)
        )
    for handler in (train, train_folder):
        parsers[handler].add_argument(
            "--drop", nargs="+", metavar="COLUMN", help="columns that are no features"
        )
    parsers[train].add_argument(
        "--set-name", help="what the reports call these features"
    )
    parsers[benchmark].add_argument(
        "--resumable", action="store_true", help="commit as it goes; rerun to continue"
    )
    return parser


def _pop_prefixed_options(options: Options, prefix: str) -> Options:
    return {
        name.removeprefix(prefix): options.pop(name)
        for name in list(options)
        if name.startswith(prefix)
    }


def _build_training_settings(spark: SparkSession, options: Options) -> TrainingSettings:
    if "algorithm_list" in options:
        options["training.algorithms"] = read_algorithm_list(
            spark, options.pop("algorithm_list")
        )
    return TrainingSettings(**_pop_prefixed_options(options, "training."))


def _report(results_df: DataFrame, report_dir: Location) -> int:
    summary_df = results_df.select(
        "selector", "name", *SPLIT_METRICS, "status"
    ).orderBy("selector", "name")
    summary_df.show(results_df.count(), truncate=False)
    print(f"The reports are in {report_dir.path}")
    return (
        0 if results_df.filter("status != 'ok'").isEmpty() else EXIT_SOME_MODELS_FAILED
    )


def select(spark: SparkSession, options: Options) -> int:
    """Select feature sets and write each as a reduced train and test table."""
    settings = SelectionSettings(**_pop_prefixed_options(options, "selection."))
    selection = run_selection(spark, settings=settings, **options)
    print(f"{len(selection.sets)} feature sets are in {selection.folder.path}")
    return 0


def train(spark: SparkSession, options: Options) -> int:
    """Cross-validate, refit and score algorithms on one train and test pair."""
    continue_on_error = "algorithm_list" in options
    settings = _build_training_settings(spark, options)
    evaluation = run_training(
        spark, settings=settings, keep_going=continue_on_error, **options
    )
    return _report(evaluation.results, evaluation.folder)


def benchmark(spark: SparkSession, options: Options) -> int:
    """Select feature sets, then score every algorithm on every set."""
    selection = SelectionSettings(**_pop_prefixed_options(options, "selection."))
    training = _build_training_settings(spark, options)
    if options.pop("resumable", False):
        return _resume(spark, selection, training, options)
    evaluation = run_benchmark(
        spark, selection=selection, training=training, **options
    ).evaluation
    return _report(evaluation.results, evaluation.folder)


def _resume(
    spark: SparkSession,
    selection: SelectionSettings,
    training: TrainingSettings,
    options: Options,
) -> int:
    target = options.get("target")
    label_count = options.get("label_count", DEFAULT_LABEL_COUNT)
    if not target or options.get("label", target) != target:
        raise InvalidInput(
            "a resumable benchmark selects and trains for one label; name it with --target"
        )
    inputs = read_pair(spark, options["train_path"], options["test_path"], label_count)
    dataset = Dataset.from_label_block(
        inputs["train"].rows, inputs["test"].rows, label_count, target
    )
    table_format = options.get("table_format", "parquet")
    job = ResumableBenchmark(
        dataset.predicting(target),
        selection,
        training,
        options["output_dir"],
        table_format,
    )
    return _report(job.finish(inputs), job.reports.current())


def train_folder(spark: SparkSession, options: Options) -> int:
    """Score every algorithm on every set that an earlier selection stored."""
    results_df = train_from_folder(
        spark, settings=_build_training_settings(spark, options), **options
    )
    results_df.select("method", "set_name", "algo", *SPLIT_METRICS, "reason").show(
        results_df.count(), truncate=False
    )
    return (
        0 if results_df.dropna(subset="reason").isEmpty() else EXIT_SOME_MODELS_FAILED
    )


def best_model(spark: SparkSession, options: Options) -> int:
    """Store the method, size and algorithm with the least cross-validated error."""
    selection = SelectionSettings(**_pop_prefixed_options(options, "selection."))
    training = _build_training_settings(spark, options)
    tables = [
        read_samples(spark, options.pop(name)) for name in ("train_path", "test_path")
    ]
    model_dir = options.pop("output_dir")
    label = options.pop("label", None)
    dataset = Dataset.from_label_block(*tables, **options)
    model = store_best_model(
        dataset.predicting(label or dataset.target), selection, training, model_dir
    )
    print(f"{model.algo} on {model.method} {model.set_name} is stored in {model_dir}")
    return 0


def score(spark: SparkSession, options: Options) -> int:
    """Predict new samples with a stored model."""
    score_samples(read_samples(spark, options.pop("samples_path")), **options).groupBy(
        "status"
    ).count().show()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return options.pop("run")(build_session(), options)
    except (InvalidInput, FileNotFoundError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
