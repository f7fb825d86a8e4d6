"""Tests that linear model queries match brute-force reference results on the same data."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.brute_force import SPLIT_METRICS, METRICS, Samples
from tests.support.results import assert_close
from winnowfit.catalog import DEFAULT_SIZES
from winnowfit.queries import regression, streams

QUERIES = [
    regression.least_squares_predictions,
    regression.ridge_predictions,
    regression.lasso_predictions,
    regression.elastic_net_predictions,
    regression.final_linear_coefficients,
    regression.scaling_mode_comparison,
    regression.nested_selection_cv,
    regression.holdout_error_by_batch,
    streams.stream_ridge_refit,
    streams.stream_holdout_scoring,
    streams.stream_daily_holdout_error,
]


def select_by_f_test(pair, k):
    train = pair[0]
    feature_names = [
        train.features[column]
        for column in sorted(brute.rank_by_correlation(train.x, train.y)[:k])
    ]
    return [samples.keeping(feature_names) for samples in pair]


@pytest.mark.parametrize(
    ("query", "tables", "algo", "scale"),
    [
        (regression.least_squares_predictions, "narrow_pair", "LR", False),
        (regression.ridge_predictions, "wide_pair", "RID", True),
        (regression.lasso_predictions, "wide_pair", "LAS", False),
        (regression.elastic_net_predictions, "wide_pair", "ENR", True),
    ],
)
def test_predictions(request, results, query, tables, algo, scale):
    pair = request.getfixturevalue(tables)
    train, test = brute.standardized(*pair) if scale else pair
    actual = results(query, "split", "row_id")
    cv, holdout = actual.loc["cv"], actual.loc["test"]
    assert list(cv.index) == list(train.frame.row_id) and list(holdout.index) == list(
        test.frame.row_id
    )
    assert list(cv.fold) == list(train.folds) and holdout.fold.isna().all()
    assert list(cv.y_true) == list(train.y) and list(holdout.y_true) == list(test.y)
    assert_close(
        cv.y_pred, brute.predict_out_of_fold(brute.linear(algo), train, train.folds)
    )
    assert_close(holdout.y_pred, brute.linear(algo)(train.x, train.y)(test.x))


@pytest.mark.parametrize("algo", ["LR", "RID", "LAS", "ENR"])
def test_final_coefficients(results, narrow, algo):
    actual = (
        results(regression.final_linear_coefficients, "algo", "term").loc[algo].weight
    )
    assert_close(
        actual[[*narrow.features, "intercept"]],
        np.append(*brute.linear_weights(algo, narrow.x, narrow.y)),
    )


def test_scaling_modes(results, narrow):
    def fit_with_fold_scaling(x, y):
        scale = brute.scaler(x)
        return lambda x_test: brute.linear("ENR")(scale(x), y)(scale(x_test))

    actual, (scaled,) = results(
        regression.scaling_mode_comparison, "mode"
    ), brute.standardized(narrow)
    modes = {
        "none": (brute.linear("ENR"), narrow),
        "global": (brute.linear("ENR"), scaled),
    }
    for mode, (fit, samples) in (
        modes | {"per_fold": (fit_with_fold_scaling, narrow)}
    ).items():
        assert actual.n[mode] == len(narrow.y)
        assert_close(
            actual.loc[mode, METRICS],
            brute.compute_metrics(
                narrow.y, brute.predict_out_of_fold(fit, samples, narrow.folds)
            ),
        )


def test_nested_selection(results, wide):
    def make_top_k_fitter(k, on_all_rows):
        def fit(x, y):
            columns = (
                brute.rank_by_correlation(wide.x, wide.y)
                if on_all_rows
                else brute.rank_by_correlation(x, y)
            )[:k]
            return lambda x_test: brute.linear("RID")(x[:, columns], y)(
                x_test[:, columns]
            )

        return fit

    actual = results(regression.nested_selection_cv, "mode", "k")
    assert len(actual) == 2 * len(DEFAULT_SIZES)
    for (mode, k), row in actual.iterrows():
        predicted = brute.predict_out_of_fold(
            make_top_k_fitter(k, mode == "all_rows"), wide, wide.folds
        )
        assert_close(row[METRICS], brute.compute_metrics(wide.y, predicted))


def test_error_by_batch(results, narrow_pair):
    train, test = narrow_pair
    predicted = brute.linear("LR")(train.x, train.y)(test.x)
    batch_ids = test.frame.batch_id.fillna(-1).to_numpy()
    actual = (
        results(regression.holdout_error_by_batch)
        .fillna({"batch_id": -1})
        .set_index("batch_id")
    )
    assert sorted(actual.index) == sorted(set(batch_ids))
    for batch_id, row in actual.iterrows():
        mask = batch_ids == batch_id
        assert (row.n, row.n_train) == (
            mask.sum(),
            (train.frame.batch_id.fillna(-1) == batch_id).sum(),
        )
        assert_close(row.bias, np.mean(predicted[mask] - test.y[mask]))
        assert_close(row[METRICS], brute.compute_metrics(test.y[mask], predicted[mask]))


def test_streaming_ridge_matches_batch_model(results, wide):
    actual = results(streams.stream_ridge_refit, "term").loc[
        [*wide.features, "intercept"]
    ]
    assert set(actual.n) == {len(wide.y)}
    assert_close(actual.weight, np.append(*brute.linear_weights("RID", wide.x, wide.y)))


def test_streamed_samples_are_scored_or_rejected(results, data_dir, narrow_pair):
    train = narrow_pair[0]
    input_df = pd.read_parquet(data_dir / "test_samples.parquet").sort_values("row_id")
    x = input_df[train.features].to_numpy(float)
    scale = brute.scaler(train.x)
    is_valid = np.isfinite(x).all(axis=1)
    actual = results(streams.stream_holdout_scoring, "row_id")
    assert list(actual.status) == list(np.where(is_valid, "scored", "rejected"))
    assert actual.y_pred[~is_valid].isna().all()
    assert_close(
        actual.y_pred[is_valid],
        brute.linear("RID")(scale(train.x), train.y)(scale(x[is_valid])),
    )
    assert_close(actual.y_true, input_df.hl_10.where(np.isfinite(input_df.hl_10)))


def test_daily_error(results, narrow_pair):
    train, test = narrow_pair
    predicted = brute.linear("LR")(train.x, train.y)(test.x)
    days = test.frame.measured_at.dt.date
    actual = results(streams.stream_daily_holdout_error, "day")
    assert set(actual.index) == set(days.dropna())
    for day, row in actual.iterrows():
        mask = (days == day).to_numpy()
        mae, rmse, _, r2 = brute.compute_metrics(test.y[mask], predicted[mask])
        assert_close(
            row, [mask.sum(), np.mean(predicted[mask] - test.y[mask]), mae, rmse, r2]
        )
