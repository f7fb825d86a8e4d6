"""Test that streaming output is unaffected by micro-batch boundaries, restarts and batch replays."""

import pyarrow.parquet as pq
import pytest

from tests.support.results import assert_same_rows
from winnowfit.operators.linear_model import LinearModel
from winnowfit.operators.scaling import Scaler
from winnowfit.streaming.logs import track_model_metrics, track_ready_sets
from winnowfit.streaming.runner import read_stream
from winnowfit.streaming.scoring import (
    score_samples,
    load_or_fit_model,
    track_daily_error,
)
from winnowfit.streaming.training import track_feature_scores, track_ridge_model

FEATURES = ("feat_2", "feat_4", "feat_6", "feat_8", "feat_10", "feat_13")
MODEL = LinearModel(
    Scaler(FEATURES, (0.5, 1e6, 0.1, 8.0, 10.0, 10.0), (0.5, *[1.0] * 5)),
    (1.0,) * 6,
    2.0,
)
JOBS = {
    "model metrics": ("prediction_log", track_model_metrics),
    "ready sets": ("output_files", track_ready_sets),
    "feature scores": (
        "train_samples",
        lambda df, output_dir: track_feature_scores(df, FEATURES, "hl_10", output_dir),
    ),
    "ridge model": (
        "train_samples",
        lambda df, output_dir: track_ridge_model(df, FEATURES, "hl_10", output_dir),
    ),
    "scored samples": (
        "test_samples",
        lambda df, output_dir: score_samples(df, MODEL, "hl_10", output_dir),
    ),
    "daily error": (
        "test_samples",
        lambda df, output_dir: track_daily_error(df, MODEL, "hl_10", output_dir),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_stream_matches_single_batch(spark, made_up_dir, tmp_path, name):
    (table, job), input_dir = JOBS[name], tmp_path / "inbox"
    source_path = str(made_up_dir / f"{table}.parquet")
    schema = spark.read.parquet(source_path).schema
    rows = pq.read_table(source_path)

    def run_job(path, output_dir):
        return (
            job(read_stream(spark, str(path), schema), str(tmp_path / output_dir))
            .drop("bad_values")
            .toArrow()
        )

    input_dir.mkdir()
    assert run_job(input_dir, "interrupted").num_rows == 0
    pq.write_table(rows[1::2], input_dir / "first.parquet")
    run_job(input_dir, "interrupted")
    # Delete the commit log entry to simulate a crash right after the batch wrote its output.
    for name in ("0", ".0.crc"):
        (tmp_path / "interrupted/checkpoint/commits" / name).unlink()
    pq.write_table(rows[::2], input_dir / "second.parquet")
    expected = run_job(source_path, "at-once")
    assert expected.num_rows > 1
    assert_same_rows(run_job(input_dir, "interrupted"), expected)


def test_restart_reuses_saved_model(spark, tmp_path):
    assert load_or_fit_model(spark, str(tmp_path), lambda: MODEL) == MODEL
    assert (
        load_or_fit_model(
            spark, str(tmp_path), lambda: pytest.fail("the model was fitted again")
        )
        == MODEL
    )
