"""Test that fallbacks for tables too wide for a full Gram matrix produce the same results."""

import numpy as np
import pytest

from tests.support.results import assert_close
from winnowfit.errors import SizeLimitError
from winnowfit.operators import rows as rows_module
from winnowfit.operators.folds import hashed_fold
from winnowfit.operators.regressors import LINEAR_LEARNER, get_regressor
from winnowfit.operators.regressors.base import get_folds_with_holdout
from winnowfit.operators.selectors.mrmr import select_mrmr_features
from winnowfit.operators.selectors.penalised import fit_regularization_path

FEATURES = [f"feat_{number}" for number in range(1, 401)]


@pytest.fixture
def rows_with_capacity(spark, made_up_dir, monkeypatch):
    """Return a factory that scans a few dozen wide rows with a limit on features per moment aggregation."""
    df = spark.read.parquet(str(made_up_dir / "wide_train.parquet")).filter(
        "row_id < 700"
    )

    def scan_with_capacity(capacity):
        monkeypatch.setattr(rows_module, "MAX_MOMENT_BYTES", 8 * 5 * capacity**2)
        return rows_module.scan_rows(df, FEATURES, "hl_10", hashed_fold(), folds=5)

    return scan_with_capacity


@pytest.mark.parametrize("l1_ratio", [1.0, 0.5])
def test_working_set_regularization_path_matches_full_path(
    rows_with_capacity, l1_ratio
):
    expected, actual = (
        fit_regularization_path(rows_with_capacity(capacity), l1_ratio)
        for capacity in (400, 220)
    )
    assert_close(actual.weights, expected.weights, absolute=1e-6)
    assert_close(actual.fold_mse, expected.fold_mse)


def test_undersized_working_set_raises(rows_with_capacity):
    with pytest.raises(SizeLimitError, match="over 5 features"):
        fit_regularization_path(rows_with_capacity(5), l1_ratio=1.0)


def test_mrmr_computes_correlations_on_demand(rows_with_capacity):
    assert_close(
        *(
            select_mrmr_features(rows_with_capacity(capacity), 40)
            for capacity in (90, 400)
        )
    )


def test_linear_models_fall_back_to_one_pass_per_feature_set(rows_with_capacity):
    trials = [
        get_regressor(algo).trial(columns)
        for algo in ("LR", "ENR")
        for columns in ([49, 2, 299], [7, 99])
    ]

    def fit_and_evaluate(rows):
        return np.append(
            LINEAR_LEARNER.models(rows, trials, get_folds_with_holdout(rows)),
            LINEAR_LEARNER.squared_errors(rows, trials),
        )

    assert_close(
        *(fit_and_evaluate(rows_with_capacity(capacity)) for capacity in (3, 400))
    )
