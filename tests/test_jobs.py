"""Tests for the outputs and failure handling of the selection, training and benchmark jobs."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.brute_force import Samples
from tests.support.made_up import LABELS, LINEAR_SIGNALS
from tests.support.results import assert_close
from winnowfit.cli import EXIT_BAD_INPUT, EXIT_SOME_MODELS_FAILED, main
from winnowfit.operators.regressors import REGRESSORS
from winnowfit.operators.selectors import SelectionSettings
from winnowfit.plans.feature_sets import FeatureSet
from winnowfit.plans.prediction_log import score_predictions
from winnowfit.plans.stored_sets import project_stored_sets
from winnowfit.plans.training import (
    TrainingSettings,
    evaluate_models,
    open_training_rows,
    run_training,
)
from winnowfit.sources.samples import Dataset, read_samples
from winnowfit.sources.storage import Location

TOP_THREE_SELECTION = SelectionSettings(["kbest_f"], sizes=[3])
RIDGE = TrainingSettings(["RID"])


@pytest.fixture
def dataset(spark, pair_paths):
    return Dataset.from_label_block(*(read_samples(spark, path) for path in pair_paths))


def test_stored_metrics_match_stored_predictions(spark, pair_paths, tmp_path):
    settings = TrainingSettings(["RID", "LR"], folds=3, tune=True)
    evaluation = run_training(
        spark,
        *pair_paths,
        str(tmp_path),
        "hl_10",
        settings,
        [*LABELS, "unknown"],
        "top_x",
    )
    output_dir = Path(evaluation.folder.path)
    results = pd.read_csv(output_dir / "results.csv", index_col="Name")
    predictions = pd.read_parquet(output_dir / "predictions")
    for (algo, split), group in predictions.groupby(["algo", "split"], observed=True):
        reported = results.loc[f"{algo}_top_x"].filter(
            like="_tr" if split == "cv" else "_te"
        )
        assert_close(
            reported, brute.compute_metrics(group["true"].values, group.pred.values)
        )
    parameters = pd.read_csv(output_dir / "parameters.csv", index_col="Method")
    trials = pd.read_csv(output_dir / "tuning.csv")
    assert parameters.Tuned.to_dict() == {"RID": True, "LR": False} and set(
        predictions.fold.dropna()
    ) == {0, 1, 2}
    assert parameters.Parameters["RID"] == trials.Parameters[trials.Mean_R2.idxmax()]


def test_cancellation_stops_job_despite_keep_going(spark, dataset, tmp_path):
    spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("unwanted")
    models = RIDGE.models([FeatureSet("all", "features", dataset.features)])
    with open_training_rows(dataset, RIDGE) as rows:
        spark.sparkContext.setJobGroup("unwanted", "cancelled before it starts")
        try:
            with pytest.raises(Exception, match="cancelled"):
                evaluate_models(
                    dataset,
                    rows,
                    models,
                    RIDGE,
                    Location(spark, str(tmp_path)),
                    keep_going=True,
                )
        finally:
            spark.sparkContext._jsc.clearJobGroup()


def test_resumable_command_reports_all_passes_and_retries_only_failures(
    spark, pair_paths, tmp_path, monkeypatch
):
    command = [
        "benchmark",
        *pair_paths,
        str(tmp_path),
        *"--resumable --methods kbest_f --sizes 2 3 --scale".split(),
    ]
    assert main(command) == EXIT_BAD_INPUT
    command += "--target hl_10 --algorithms RID LATE".split()
    assert main(command) == EXIT_SOME_MODELS_FAILED
    monkeypatch.setitem(REGRESSORS, "LATE", REGRESSORS["RID"])
    assert main(command) == 0

    (output_dir,) = tmp_path.iterdir()
    results = pd.read_parquet(output_dir / "reports/v000002/results").set_index("name")
    assert results.pass_no.to_dict() == {
        "RID_top_2": 1,
        "RID_top_3": 1,
        "LATE_top_2": 2,
        "LATE_top_3": 2,
    }
    assert_close(results.rmse_te["LATE_top_3"], results.rmse_te["RID_top_3"])
    assert all((Path(path) / "parameters.csv").exists() for path in results.folder)
    assert list(pd.read_csv(output_dir / "reports/v000001/results.csv").Status) == [
        "failed",
        "failed",
        "ok",
        "ok",
    ]
    assert len(list(output_dir.glob("feature_sets/*/kbest_f/*.parquet"))) == 4


def test_projection_reports_skipped_sets_and_writes_only_to_output_dir(
    spark, made_up_dir, dataset, tmp_path
):
    project_stored_sets(
        spark.read.parquet(str(made_up_dir / "feature_lists.parquet")),
        dataset,
        str(tmp_path),
    )
    (output_dir,) = tmp_path.iterdir()
    skipped = pd.read_csv(output_dir / "skipped_sets.csv", index_col="set").reason
    assert set(skipped.index) == {"train_only", "nothing", "many"}
    assert "feat_25" in skipped["many"] and "feat_99" not in skipped["many"]
    assert len(list(output_dir.glob("*/*.parquet"))) == 6
    written = pd.read_parquet(output_dir / "lab/lab_top_3_test.parquet")
    assert list(written) == ["row_id", "feat_7", "feat_1", "feat_4", *LABELS]


def test_invalid_prediction_rows_are_deduplicated_and_quarantined(
    spark, made_up_dir, tmp_path
):
    path = made_up_dir / "prediction_log.parquet"
    score_predictions(spark.read.parquet(str(path)), str(tmp_path))
    values = pd.read_parquet(path).drop_duplicates()[["y_true", "y_pred"]]
    is_invalid = ~np.isfinite(values).all(axis=1)
    assert len(pd.read_parquet(tmp_path / "v000001/quarantine")) == is_invalid.sum() > 0


def test_cli_writes_csv_reports_from_csv_inputs(
    spark, made_up_dir, pair_paths, tmp_path, capsys
):
    csv_paths = [str(tmp_path / f"{split}.csv") for split in ("train", "test")]
    for source, csv_path in zip(pair_paths, csv_paths):
        pd.read_parquet(source).iloc[:, 3:].to_csv(csv_path, index=False)
    select_args = "--methods kbest_f --sizes 3 --cv-folds 4 --table-format csv".split()
    assert main(["select", *csv_paths, str(tmp_path / "sets"), *select_args]) == 0

    subset_paths = [
        str(tmp_path / f"sets/v000001/kbest_f/kbest_f_top_3_{split}.csv")
        for split in ("train", "test")
    ]
    (tmp_path / "list").write_text("# made up\n\nKNN\r\n lr")
    train_args = [
        "--label",
        "hl_10",
        "--algorithm-list",
        str(tmp_path / "list"),
        "--prediction-format",
        "csv",
    ]
    assert (
        main(
            [
                "train",
                *subset_paths,
                str(tmp_path / "models"),
                *train_args,
                "--drop",
                *LABELS,
            ]
        )
        == EXIT_SOME_MODELS_FAILED
    )
    train, test = Samples.read_pair(
        made_up_dir, "train_samples", "test_samples", sorted(LINEAR_SIGNALS)
    )
    expected = brute.compute_metrics(
        test.y, brute.linear("LR")(train.x, train.y)(test.x)
    )
    results = pd.read_csv(tmp_path / "models/v000001/results.csv", index_col="Name")
    written = pd.concat(
        map(pd.read_csv, (tmp_path / "models").rglob("algo=LR/split=test/*.csv"))
    )
    assert_close(results.loc["LR_New"].filter(like="_te"), expected)
    assert_close(
        brute.compute_metrics(written["true"].values, written.pred.values), expected
    )

    benchmark_command = [
        "benchmark",
        *csv_paths,
        str(tmp_path / "both"),
        *select_args,
        "--algorithms",
        "LR",
        "--scale",
    ]
    assert main(benchmark_command) == EXIT_BAD_INPUT
    assert (
        main([*benchmark_command, "--target", "hl_10"]) == 0
        and "LR_top_3" in capsys.readouterr().out
    )
