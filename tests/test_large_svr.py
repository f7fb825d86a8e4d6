"""Tests for the support vector regression code path used for large tables."""

import pytest

from tests.support.results import assert_close
from tests.test_learners import FOLDS, WIDTH, make_block, to_spark_rows
from winnowfit.operators import state
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.regressors import get_regressor, svr


@pytest.mark.parametrize("kernel", ["rbf", "linear"])
def test_cached_and_recomputed_duals_give_same_model(spark, monkeypatch, kernel):
    block = make_block(300)
    regressor = get_regressor("SVR")
    trials = [regressor.trial(range(WIDTH), {"kernel": kernel, "centres": 32})]
    expected = regressor.learner.fit(GroupRows.of(block, FOLDS), trials, range(FOLDS))(
        block
    )
    for module, name in (
        (state, "KEPT_ROWS"),
        (svr, "KEPT_ROWS"),
        (svr, "_KEPT_COEFFICIENTS"),
    ):
        monkeypatch.setattr(module, name, 0)
    assert_close(
        regressor.learner.fit(to_spark_rows(spark, block), trials, range(FOLDS))(block),
        expected,
    )
