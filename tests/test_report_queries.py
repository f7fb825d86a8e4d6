"""Test approximate statistics, folds, correlations and JSON exports against exact results on the same data."""

import json

import numpy as np
import pandas as pd

from tests.support import brute_force as brute
from tests.support.brute_force import METRICS, Samples
from tests.support.results import assert_close
from winnowfit.queries import history, preparation, uploads

QUERIES = [
    preparation.approx_feature_profile,
    preparation.feature_correlation_matrix,
    preparation.fold_assignment,
    history.approx_error_quantiles,
    history.feature_sets_json_export,
    uploads.csv_training_job,
]


def assert_quantile(estimate, values, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_feature_profile(results, data_dir):
    samples = pd.read_parquet(data_dir / "wide_train.parquet").filter(like="feat_")
    actual = results(preparation.approx_feature_profile, "feature")
    assert set(actual.index) == set(samples)
    for row in actual.itertuples():
        values = samples[row.Index].to_numpy(float)
        values = values[np.isfinite(values)]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert abs(row.n_distinct - len(set(values))) <= max(1, 0.05 * len(set(values)))
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_quantile(estimate, values, quantile, 0.01)


def test_pairwise_correlations(results, data_dir):
    samples = Samples.read(data_dir, "wide_train", target="feat_1")
    actual = results(preparation.feature_correlation_matrix)
    get_indices = pd.Index(samples.features).get_indexer
    idx_a = get_indices(actual.feature_a)
    idx_b = get_indices(actual.feature_b)
    n_features = len(samples.features)
    assert (
        len(set(zip(idx_a, idx_b))) == len(actual) == n_features * (n_features - 1) // 2
        and (idx_a < idx_b).all()
    )
    assert set(actual.n) == {len(samples.y)}
    assert_close(
        actual.r, pd.DataFrame(samples.x).corr().to_numpy()[idx_a, idx_b], absolute=1e-9
    )


def test_folds_are_balanced(results, data_dir):
    actual = results(preparation.fold_assignment, "row_id")
    assert list(actual.index) == sorted(
        pd.read_parquet(data_dir / "train_samples.parquet").row_id
    )
    expected_folds = [
        fold
        for fold, row_ids in enumerate(np.array_split(actual.index, 5))
        for _ in row_ids
    ]
    assert list(actual.tuning_fold) == sorted(actual.cv_fold) == expected_folds
    assert 0.15 < (actual.cv_fold.diff() == 0).mean() < 0.25
    assert actual.value_counts(normalize=True).between(0.02, 0.06).all()


def test_error_quantiles(results, data_dir):
    log = pd.read_parquet(data_dir / "prediction_log.parquet").drop_duplicates()
    log = log[
        log.attempt
        == log.groupby(["run_id", "method", "set_name", "algo"]).attempt.transform(
            "max"
        )
    ]
    log = log[np.isfinite(log.y_true) & np.isfinite(log.y_pred)]
    errors = dict(list((log.y_pred - log.y_true).abs().groupby([log.algo, log.split])))
    actual = results(history.approx_error_quantiles, "algo", "split")
    assert set(actual.index) == set(errors)
    for row in actual.itertuples():
        assert (row.n, row.max_error) == (
            len(errors[row.Index]),
            errors[row.Index].max(),
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_quantile(estimate, errors[row.Index], quantile, 0.002)


def test_json_export_matches_selection_log(results, data_dir):
    expected = {}
    log = (
        pd.read_parquet(data_dir / "selection_log.parquet")
        .dropna()
        .drop_duplicates()
        .sort_values("pos")
    )
    for row in log.itertuples():
        expected.setdefault(row.run_id, {}).setdefault(row.method, {}).setdefault(
            row.set_name, []
        ).append(row.feature)
    actual = results(history.feature_sets_json_export, "run_id")
    assert actual.document.map(json.loads).to_dict() == expected
    for row in actual.itertuples():
        sizes = [
            len(features)
            for sets in expected[row.Index].values()
            for features in sets.values()
        ]
        assert (row.n_methods, row.n_sets, row.n_entries) == (
            len(expected[row.Index]),
            len(sizes),
            sum(sizes),
        )


def test_ridge_per_upload(results, data_dir):
    expected = {}
    files = brute.parse_uploads(data_dir)
    for dataset_id in sorted({dataset_id for dataset_id, _ in files}):
        train, test = files.get((dataset_id, "train")), files.get((dataset_id, "test"))
        if train is None or test is None or train.empty or test.empty:
            continue
        features = [name for name in train.columns[:-6] if name in test]
        target = train.columns[-1]
        if features and target in test:
            y_pred = brute.linear("RID")(train[features].values, train[target].values)(
                test[features].values
            )
            expected[dataset_id] = [
                len(features),
                len(train),
                len(test),
                *brute.compute_metrics(test[target].values, y_pred),
            ]
    actual = results(uploads.csv_training_job, "dataset_id")
    assert list(actual.index) == list(expected)
    assert_close(
        actual[["n_features", "n_train", "n_test", *METRICS]], list(expected.values())
    )
