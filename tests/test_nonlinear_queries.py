"""Tests that tree, ensemble, kernel and neural network models are about as accurate as reference models."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.brute_force import SPLIT_METRICS
from tests.support.results import assert_close
from winnowfit.queries import regression

EXACT_TREES = {
    regression.regularized_boosting_predictions: partial(
        brute.Boosting, rate=0.3, max_depth=6, penalty=1
    ),
    regression.gradient_boosting_predictions: partial(brute.Boosting, max_depth=3),
    regression.adaboost_predictions: brute.AdaBoost,
    regression.random_forest_predictions: brute.Forest,
    regression.decision_tree_predictions: brute.Tree,
}
QUERIES = [
    *EXACT_TREES,
    regression.svr_predictions,
    regression.mlp_predictions,
    regression.linear_svr_fit,
]


def rmse(y, predicted):
    return brute.compute_metrics(y, np.asarray(predicted))[1]


def check_and_get_predictions(results, query, train, test):
    """Check that each row has exactly one prediction, then return the out-of-fold and test predictions."""
    actual = results(query, "split", "row_id")
    cv, holdout = actual.loc["cv"], actual.loc["test"]
    assert list(cv.fold) == list(train.folds) and holdout.fold.isna().all()
    assert list(cv.y_true) == list(train.y) and list(holdout.y_true) == list(test.y)
    # Check for leakage: training on the validation fold would make CV error much lower than test error.
    assert 0.8 < rmse(train.y, cv.y_pred) / rmse(test.y, holdout.y_pred) < 1.3
    return cv.y_pred, holdout.y_pred


@pytest.mark.parametrize("query", EXACT_TREES, ids=lambda query: query.__name__)
def test_tree_models(results, narrow_pair, query):
    train, test = narrow_pair
    cv, holdout = check_and_get_predictions(results, query, train, test)
    assert_close(
        rmse(test.y, holdout),
        rmse(test.y, EXACT_TREES[query](train.x, train.y)(test.x)),
        relative=0.12,
    )
    if "boosting" not in query.__name__:
        assert pd.concat([cv, holdout]).between(train.y.min(), train.y.max()).all()


def test_gaussian_svr(results, narrow_pair):
    train, test = brute.standardized(*narrow_pair)
    _, holdout = check_and_get_predictions(
        results, regression.svr_predictions, train, test
    )
    reference_model = brute.Svr(
        train.x, train.y, gamma=1 / (len(train.features) * train.x.var())
    )
    assert_close(
        rmse(test.y, holdout), rmse(test.y, reference_model(test.x)), relative=0.05
    )


def test_mlp_is_no_worse_than_linear_regression(results, narrow_pair):
    train, test = narrow_pair
    _, holdout = check_and_get_predictions(
        results, regression.mlp_predictions, train, test
    )
    assert rmse(test.y, holdout) < 1.05 * rmse(
        test.y, brute.linear("LR")(train.x, train.y)(test.x)
    )


def test_linear_svr_minimizes_objective(results, narrow):
    (samples,), actual = brute.standardized(narrow), results(
        regression.linear_svr_fit, "term"
    )
    weights = actual.weight[narrow.features].to_numpy()
    residuals = samples.y - samples.x @ weights - actual.weight["intercept"]
    objective = weights @ weights / 2 + np.maximum(np.abs(residuals) - 0.1, 0).sum()
    assert_close(actual.objective, objective)
    assert objective <= 1.0005 * brute.Svr(samples.x, samples.y).lower_bound
    assert not weights[np.ptp(narrow.x, axis=0) == 0].any() and set(actual.n) == {
        len(narrow.y)
    }
