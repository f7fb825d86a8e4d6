"""Tests that physical plans minimize scans and shuffles so queries scale to large tables."""

import re

import pytest
from winnowfit.queries import history, preparation, selection


@pytest.fixture
def plan_of(spark, made_up_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain_query(query):
        query(session, str(made_up_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query", [history.model_leaderboard, history.feature_consensus]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        preparation.feature_set_projection,
        preparation.scaler_apply_holdout,
        preparation.fold_assignment,
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_f_test_scans_once_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(selection.kbest_f_selection)
    assert plan.count("ReadSchema") == 1 and "partial_covar_pop" in plan
