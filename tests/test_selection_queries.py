"""Test selectors with no SQL equivalent against brute-force references or by their predictive performance."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.brute_force import Samples
from tests.support.results import assert_close, assert_ranked_by
from winnowfit.catalog import DEFAULT_SIZES
from winnowfit.queries import selection


def alpha_grid(samples, l1_ratio):
    alpha_max = np.abs((samples.y - samples.y.mean()) @ samples.x).max() / (
        len(samples.y) * l1_ratio
    )
    return alpha_max * 0.001 ** (np.arange(100) / 99)


def block_cv_errors(samples, alphas, l1_ratio):
    """Yield the validation MSE per alpha for each contiguous fold, training on the remaining folds."""
    for val_mask in (samples.blocks == block for block in range(5)):
        x, y = samples.x[~val_mask], samples.y[~val_mask]
        y_pred = (samples.x[val_mask] - x.mean(axis=0)) @ brute.elastic_net_weights(
            x, y, alphas, l1_ratio
        ) + y.mean()
        yield np.mean((y_pred - samples.y[val_mask, None]) ** 2, axis=0)


def constant_features(samples):
    return {
        name
        for name, value_range in zip(samples.features, np.ptp(samples.x, axis=0))
        if not value_range
    }


def sort_by_column_order(samples, features):
    return sorted(features, key=samples.features.index)


@pytest.mark.parametrize(
    ("query", "l1_ratio", "scale"),
    [
        (selection.lasso_selection, 1, True),
        (selection.unscaled_lasso_selection, 1, False),
        (selection.elasticnet_selection, 0.5, True),
    ],
)
def test_penalised_ranking(results, wide, query, l1_ratio, scale):
    (samples,) = brute.standardized(wide) if scale else [wide]
    actual = results(query, "feature").loc[wide.features]
    alphas = alpha_grid(samples, l1_ratio)
    (alpha,) = set(actual.alpha)
    (step,) = np.flatnonzero(np.isclose(alphas, alpha, rtol=1e-9, atol=0))
    candidate_steps = sorted(
        {0, step // 2, step - 2, step - 1, step, step + 1, step + 2, step + 8}
        & set(range(100))
    )
    assert (
        candidate_steps[
            sum(block_cv_errors(samples, alphas[candidate_steps], l1_ratio)).argmin()
        ]
        == step
    )
    assert_close(
        actual.weight,
        brute.elastic_net_weights(samples.x, samples.y, [alpha], l1_ratio)[:, 0],
    )
    assert_ranked_by(actual["rank"], actual.weight.abs())
    assert_close(
        actual.min_k,
        [
            min((k for k in DEFAULT_SIZES if k >= rank), default=np.nan)
            for rank in actual["rank"]
        ],
    )


def test_lasso_path(results, narrow):
    (samples,), actual = brute.standardized(narrow), results(
        selection.lasso_cv_path, "step"
    )
    alphas = alpha_grid(samples, 1)
    errors = np.array(list(block_cv_errors(samples, alphas, 1)))
    l1_norms = np.abs(brute.elastic_net_weights(samples.x, samples.y, alphas, 1)).sum(
        axis=0
    )
    assert_close(
        actual.T,
        [alphas, errors.mean(axis=0), errors.min(axis=0), errors.max(axis=0), l1_norms],
    )


def test_mrmr(results, wide):
    columns, steps = brute.mrmr(wide.x, wide.y, 800)
    actual = results(selection.mrmr_selection, "rank")
    assert list(actual.feature) == [wide.features[column] for column in columns]
    assert_close(actual[["relevance", "redundancy", "score"]], steps)


def test_knn_mutual_information(results, narrow):
    actual = results(selection.mutual_information_selection, "feature").loc[
        narrow.features
    ]
    n_rows = len(narrow.y)
    expected = [brute.knn_mutual_information(column, narrow.y) for column in narrow.x.T]
    assert set(actual.n) == {n_rows}
    assert_close(actual.mi, expected, absolute=1 / math.sqrt(n_rows))
    assert not actual.mi[list(constant_features(narrow))].any()
    assert_ranked_by(actual["rank"], actual.mi)


def test_relief(results, narrow):
    actual = results(selection.relieff_selection, "feature").loc[narrow.features]
    expected = brute.relief(narrow.x, narrow.y)
    assert_close(actual.weight, expected, absolute=0.1 * np.abs(expected).max())
    assert_ranked_by(actual["rank"], actual.weight)


def test_forest_importance(results, narrow):
    actual = results(selection.random_forest_selection, "feature").loc[narrow.features]
    assert_close(
        actual.importance, brute.Forest(narrow.x, narrow.y).importance(), absolute=0.02
    )
    assert_close(actual.importance.sum(), 1)
    assert not actual.importance[list(constant_features(narrow))].any()
    assert_ranked_by(actual["rank"], actual.importance)


def test_boosted_tree_importance(results, narrow):
    actual = results(selection.boosted_tree_selection, "feature").loc[narrow.features]
    gains = sum(
        tree.gains
        for tree in brute.Boosting(narrow.x, narrow.y, max_leaves=31, min_leaf=20).trees
    )
    assert_close(actual.gain, gains, absolute=0.02 * gains.sum())
    assert 100 < actual.n_splits.sum() <= 3000
    assert list(actual.gain > 0) == list(actual.n_splits > 0)
    assert not actual.n_splits[list(constant_features(narrow))].any()
    for rank_col, score_col in (("rank", "n_splits"), ("gain_rank", "gain")):
        assert_ranked_by(actual[rank_col], actual[score_col])
        assert brute.subset_r2_ratio(narrow, actual.index[actual[rank_col] <= 10]) > 0.9


@pytest.mark.parametrize(
    "query", [selection.rfe_svm_selection, selection.rfe_forest_selection]
)
def test_rfe_selects_predictive_features(results, narrow, query):
    actual = results(query, "k", "pos").feature
    for size, min_r2_ratio in ((5, 0.75), (10, 0.9), (20, 0.9)):
        selected = list(actual[size])
        assert len(
            set(selected) - constant_features(narrow)
        ) == size and selected == sort_by_column_order(narrow, selected)
        assert brute.subset_r2_ratio(narrow, selected) > min_r2_ratio


@pytest.mark.parametrize("size", [5, 10, 20])
def test_svm_rfe_matches_brute_force(results, narrow, size):
    (samples,), step = brute.standardized(narrow), len(narrow.features) // 5
    while len(samples.features) > size:
        importance = np.abs(
            brute.Svr(samples.x, samples.y, tolerance=1e-3).duals @ samples.x
        ).round(9)
        selected = np.argsort(-importance, kind="stable")[
            : max(len(importance) - step, size)
        ]
        samples = samples.keeping([samples.features[idx] for idx in sorted(selected)])
    assert (
        list(results(selection.rfe_svm_selection, "k", "pos").feature[size])
        == samples.features
    )


def test_boruta(results, narrow):
    actual = results(selection.boruta_selection, "rank")
    confirmed = list(actual.feature[actual.decision == "confirmed"])
    assert list(actual.index) == list(range(1, len(narrow.features) + 1))
    assert list(actual.decision) == sorted(
        actual.decision, key=["confirmed", "tentative", "rejected"].index
    )
    assert (
        actual.hits.between(0, actual.rounds).all()
        and actual.rounds.between(1, 100).all()
    )
    assert constant_features(narrow) <= set(
        actual.feature[actual.decision == "rejected"]
    )
    assert brute.subset_r2_ratio(narrow, confirmed) > 0.9 and len(
        confirmed
    ) < 0.6 * len(narrow.features)
