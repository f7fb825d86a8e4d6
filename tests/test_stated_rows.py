"""Check hand-calculated or NumPy expected values for queries otherwise tested against their SQL equivalents."""

import math
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import brute_force as brute
from tests.support.brute_force import Samples
from tests.support.made_up import BIG_ID
from tests.support.results import QueryResults, assert_close
from winnowfit.queries import history, preparation, selection, streams, uploads

# Synthetic attempts: (algorithm, attempt number, constant prediction error per split).
ATTEMPTS = [
    ("RID", 1, {"cv": 1, "test": 2}),
    ("LR", 1, {"cv": 4, "test": 2}),
    ("DTR", 1, {"cv": 1, "test": 1}),
    ("DTR", 2, {"cv": 1, "test": 3}),
    ("GBR", 1, {"cv": 2, "test": 0.5}),
    ("GBR", 3, {"cv": 2, "test": math.nan}),
    ("SVR", 1, {"cv": 0, "test": 9}),
]
# Synthetic feature sets: (run ID, method, features).
SETS = [
    (1, "lasso", ["a", "b", "a"]),
    (1, "mrmr", ["b", "c", None]),
    (2, "lasso", ["B"]),
    (2, "mrmr", ["B"]),
]


@pytest.fixture(scope="module")
def made_up(spark, made_up_dir):
    slow_queries = [
        uploads.csv_selection_job,
        selection.binned_mutual_information,
        streams.stream_feature_scores,
    ]
    with QueryResults(spark, made_up_dir, slow_queries) as results:
        yield results


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    predictions = [
        {
            "run_id": 1,
            "method": "lasso",
            "set_name": "top_2",
            "algo": algo,
            "attempt": np.int32(attempt),
        }
        | {
            "split": split,
            "row_no": row_no,
            "y_true": 4.0 * row_no,
            "y_pred": 4.0 * row_no + error,
        }
        | {"written_at": datetime(2025, 1, attempt, tzinfo=UTC)}
        for algo, attempt, errors in ATTEMPTS
        for split, error in errors.items()
        for row_no in (0, 1, 1)
    ]
    selections = [
        {
            "run_id": run_id,
            "method": method,
            "set_name": "top_3",
            "pos": np.int32(pos),
            "feature": feature,
        }
        for run_id, method, features in SETS
        for pos, feature in enumerate(features, start=1)
    ]
    runs = [{"run_id": run_id, "dataset_id": 7} for run_id in (1, 2)]
    log_dir = tmp_path_factory.mktemp("logs")
    for name, rows in {
        "prediction_log": predictions,
        "selection_log": selections,
        "run_requests": runs,
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), log_dir / f"{name}.parquet")
    with QueryResults(
        spark, log_dir, [history.results_upsert_job, streams.stream_model_metrics]
    ) as results:
        yield results


def to_tuples(df, *columns):
    return list(df[list(columns)].itertuples(name=None))


def test_only_latest_attempt_is_scored_even_if_incomplete(logs):
    actual = logs(history.prediction_scoring_job, "algo").fillna(-1).loc[["DTR", "GBR"]]
    assert to_tuples(actual, "attempt", "n_tr", "n_te", "rmse_te", "r2_te") == [
        ("DTR", 2, 2, 2, 3, 1 - 9 / 4),
        ("GBR", 3, 2, 0, -1, -1),
    ]


def test_upsert_ignores_incomplete_rerun(logs):
    actual = logs(history.results_upsert_job, "algo").loc[["DTR", "GBR"]]
    assert to_tuples(actual, "attempt", "mae_te") == [("DTR", 2, 3), ("GBR", 1, 0.5)]


def test_leaderboard_breaks_ties_by_name(logs):
    actual = logs(history.model_leaderboard, "place")
    assert to_tuples(actual, "algo", "rmse_te", "n_models") == [
        (1, "LR", 2, 4),
        (2, "RID", 2, 4),
        (3, "DTR", 3, 4),
    ]


def test_tied_algorithms_have_equal_rank(logs):
    actual = logs(history.algorithm_comparison, "algo").fillna(-1)
    assert to_tuples(actual, "n_wins", "mean_place", "median_error_ratio") == [
        ("DTR", 0, 3, 3),
        ("LR", 1, 1, 0.5),
        ("RID", 1, 1, 2),
        ("SVR", 0, 4, -1),
    ]


def test_streamed_predictions_are_deduplicated(logs):
    actual = (
        logs(streams.stream_model_metrics, "algo", "attempt", "split")
        .fillna({"mae": -1})
        .loc["GBR", 3]
    )
    assert to_tuples(actual, "n", "n_bad", "mae") == [
        ("cv", 2, 0, 2),
        ("test", 0, 2, -1),
    ]


def test_agreement_and_consensus(logs):
    agreement = logs(history.selector_agreement, "method_a", "method_b").loc[
        "lasso", "mrmr"
    ]
    assert_close(
        agreement[["n_runs", "mean_jaccard", "n_identical", "n_disjoint"]],
        [2, (1 / 3 + 1) / 2, 1, 0],
    )
    consensus = logs(history.feature_consensus, "place")
    assert to_tuples(consensus, "feature", "share") == [
        (1, "B", 0.5),
        (2, "b", 0.5),
        (3, "a", 0.25),
        (4, "c", 0.25),
    ]


def test_upload_validation_reports_first_matching_status(made_up):
    actual = made_up(uploads.csv_file_validation, "role", "dataset_id").loc["train"]
    assert list(actual.status[[2, 3, 6, 7]]) == [
        "ok",
        "duplicate_names",
        "no_rows",
        "too_few_columns",
    ]
    assert list(actual.loc[BIG_ID]) == [14, 84, 2, 9, 84, "g1", "bad_lines"]
    row = made_up(uploads.align_train_test_columns, "dataset_id").loc[2]
    assert [list(row.train_only), list(row.test_only), row.features_differ] == [
        [],
        ["größe", "G4x"],
        True,
    ]


def test_upload_loading_and_selection_match_reference(made_up, made_up_dir):
    expected = brute.parse_uploads(made_up_dir)[BIG_ID, "train"]
    actual = made_up(uploads.csv_load_typed_rows, "dataset_id", "role", "row_no").loc[
        BIG_ID, "train"
    ]
    assert list(actual.index) == [*range(80), 81, 92, 93, 94]
    assert_close(np.hstack([list(actual.features), list(actual.labels)]), expected)
    top_idx = sorted(
        brute.rank_by_correlation(expected.values[:, :-6], expected.hl_10.values)[:5]
    )
    assert list(
        made_up(uploads.csv_selection_job, "dataset_id", "pos").feature[BIG_ID]
    ) == list(expected.columns[top_idx])


def test_manual_feature_set_validation_and_projection(made_up, made_up_dir):
    row = made_up(preparation.feature_list_validation, "set_name").loc["many"]
    assert [row.n_missing, list(row.first_missing)] == [
        6,
        ["Feat_2", " feat_3", "hl_10", "row_id", "feat_25"],
    ]
    test = pd.read_parquet(made_up_dir / "test_samples.parquet").sort_values("row_id")
    projected = made_up(
        preparation.feature_set_projection, "set_name", "split", "row_id"
    ).loc["top_3", "test"]
    assert_close(list(projected.features), test[["feat_7", "feat_1", "feat_4"]])


def test_column_statistics_use_only_finite_values(made_up, made_up_dir):
    report = made_up(preparation.missing_value_report, "split", "column_name").loc[
        "train"
    ]
    assert to_tuples(
        report.loc[["feat_8", "feat_100", "hl_10"]],
        "n_null",
        "n_nan",
        "n_infinite",
        "is_constant",
    ) == [
        ("feat_8", 0, 0, 4, False),
        ("feat_100", 0, 0, 0, True),
        ("hl_10", 2, 2, 0, False),
    ]
    wide, train, test = (
        pd.read_parquet(made_up_dir / f"{name}.parquet")
        .sort_values("row_id")
        .feat_8.where(np.isfinite)
        for name in ("wide_train", "train_samples", "test_samples")
    )
    assert_close(
        made_up(preparation.scaler_fit, "feature").loc["feat_8"],
        [136, wide.mean(), *[wide.std(ddof=0)] * 2],
    )
    scaled = made_up(preparation.scaler_apply_holdout, "row_id").scaled
    assert_close([row[7] for row in scaled], (test - train.mean()) / train.std(ddof=0))


def test_f_scores_are_consistent_with_correlations(made_up, made_up_dir):
    def compute_f_scores(samples):
        r_squared = brute.correlations(samples.x, samples.y) ** 2
        return pd.Series(
            r_squared / (1 - r_squared) * (len(samples.y) - 2), samples.features
        )

    wide, narrow = (
        Samples.read(made_up_dir, name) for name in ("wide_train", "train_samples")
    )
    assert_close(
        made_up(selection.kbest_f_selection, "feature").f_score[wide.features],
        compute_f_scores(wide),
    )
    assert_close(
        made_up(streams.stream_feature_scores, "feature").f_score[narrow.features],
        compute_f_scores(narrow),
    )
    lab_b_scores = compute_f_scores(
        Samples.read(made_up_dir, "wide_train", target="lab_b")
    )
    assert_close(
        made_up(selection.all_targets_selection, "label", "rank").f_score["lab_b"],
        lab_b_scores.nlargest(100),
    )
    ranks = [
        brute.rank_by_correlation(
            wide.x[wide.folds != f], wide.y[wide.folds != f]
        ).argsort()
        + 1
        for f in range(5)
    ]
    assert list(
        made_up(selection.selection_stability, "feature").worst_rank[wide.features]
    ) == list(np.max(ranks, 0))


def test_binned_mutual_information_for_count_feature(made_up, made_up_dir):
    df = Samples.read(made_up_dir, "wide_train").frame
    bins = (
        (df[name].rank(method="min") - 1) * 16 // len(df)
        for name in ("feat_50", "hl_10")
    )
    joint = pd.crosstab(*bins, normalize=True).values
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    expected = np.sum(joint[joint > 0] * np.log((joint / marginal_product)[joint > 0]))
    actual = made_up(selection.binned_mutual_information, "feature").loc["feat_50"]
    assert_close([actual.n_bins, actual.mi], [len(joint), expected])
