"""Tests for the distributed operators, with size thresholds lowered to exercise the large-table code paths."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.results import assert_close
from winnowfit.errors import SizeLimitError
from winnowfit.operators import grouped_ridge, partials
from winnowfit.operators.blocks import poisson, uniform
from winnowfit.operators.folds import assign_folds
from winnowfit.operators.moments import Moments, merge_statistics
from winnowfit.operators.regressors.solvers import PenalisedSolver, solve_least_squares
from winnowfit.operators.selectors.elimination import eliminate_features
from winnowfit.operators.skew import exact_median, salted_join
from winnowfit.sources.frames import collect_at_most


@pytest.mark.parametrize("partitions", [1, 3, 11])
@pytest.mark.parametrize("shuffled", [False, True])
def test_aggregation_is_independent_of_merge_strategy(
    spark, monkeypatch, partitions, shuffled
):
    if shuffled:
        monkeypatch.setattr(partials, "COLLECTED_BYTES", 0)
        monkeypatch.setattr(partials, "MAX_FAN_IN", 3)

    def key_by_remainder(number):
        return [(number % 3, (1, np.array([number])))]

    def map_partition(batches):
        return (
            pair
            for batch in batches
            for number in batch["id"].to_pylist()
            for pair in key_by_remainder(number)
        )

    def compute_mean(total):
        return total[1][0] / total[0]

    numbers_df = spark.range(100, numPartitions=partitions).where("id >= 30")
    means = partials.aggregate_by_key(
        numbers_df, partitions, map_partition, 48, compute_mean
    )
    assert means == {key: np.mean(range(30 + key, 100, 3)) for key in range(3)}
    assert means == partials.aggregate_rdd_by_key(
        spark, numbers_df.rdd.keys(), key_by_remainder, 48, compute_mean
    )


def test_size_limits_raise_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError):
        partials.aggregate_by_key(
            spark.range(1), 1, list, partials.MAX_SHARED_BYTES + 1
        )
    with pytest.raises(SizeLimitError):
        collect_at_most(spark.range(4), 3, "numbers")


def test_merged_moments_preserve_precision():
    values = np.random.default_rng(0).normal(size=(500, 3)) * [1e-3, 0, 1] + [
        1e9,
        0.1,
        0,
    ]
    merged = merge_statistics(
        Moments.of(chunk) for chunk in np.split(values, [1, 30, 333])
    )
    assert_close(
        merged.scatter,
        500 * np.cov((values - values[0]).T, bias=True),
        absolute=1e-5,
        relative=1e-4,
    )
    assert merged.summary.std[1] == 0 and np.isnan(merged.summary.f_scores()[1])


@pytest.mark.parametrize("rows", [15, 200])
@pytest.mark.parametrize(
    ("alpha", "l1_ratio"), [(1e-3, 1), (0.3, 1), (0.01, 0.5), (100, 0.9)]
)
def test_penalised_fit_meets_its_optimality_conditions(rows, alpha, l1_ratio):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 40)) * rng.choice([0.01, 1, 50], 40)
    x[:, 5], x[:, 6], x[:, 7] = x[:, 0], -x[:, 1], 3
    y = x[:, :4] @ (1 / x[:, :4].std(axis=0)) + rng.normal(size=rows)
    model = PenalisedSolver(Moments.of(np.column_stack([x, y]))).elastic_net(
        alpha, l1_ratio
    )
    weights = model[:-1]
    residuals = y - x @ model[:-1] - model[-1]
    neg_gradient = residuals @ x / rows - alpha * (1 - l1_ratio) * weights
    assert_close(
        neg_gradient[weights != 0],
        alpha * l1_ratio * np.sign(weights[weights != 0]),
        absolute=1e-8,
        relative=0,
    )
    assert (np.abs(neg_gradient) <= alpha * l1_ratio + 1e-8).all() and abs(
        residuals.mean()
    ) < 1e-9
    assert weights[7] == 0 and weights[5] == (0 if l1_ratio == 1 else weights[0])


@pytest.mark.parametrize("rows", [6, 80])
def test_least_squares_returns_minimum_norm_solution(rows):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 10)) * np.geomspace(0.01, 100, 10)
    y = rng.normal(size=rows)
    x[:, 2], x[:, 3] = 2 * x[:, 4] - x[:, 5], 7
    assert_close(
        solve_least_squares(Moments.of(np.column_stack([x, y]))),
        np.append(*brute.linear_weights("LR", x, y)),
    )


@pytest.mark.parametrize(
    "ids", [[], [7], [-(2**63), -1, 2**63 - 1], [*range(4000), 2**50, 2**62, -(2**61)]]
)
def test_folds_depend_only_on_row_ids(spark, ids):
    df = spark.createDataFrame([(row_id,) for row_id in ids], "row_id long")
    assigned = sorted(assign_folds(df).collect())
    expected_folds = [
        fold
        for fold, chunk in enumerate(np.array_split(range(len(ids)), 5))
        for _ in chunk
    ]
    assert (
        [row.tuning_fold for row in assigned]
        == sorted(row.cv_fold for row in assigned)
        == expected_folds
    )
    assert sorted(assign_folds(df.repartition(3)).collect()) == assigned


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 20), 7) AS key", "id div 50 AS salt"
    )
    lookup_df = spark.range(15).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(skewed_df, lookup_df, ["key"], "salt", "left").select(
        "id", "value"
    )
    assert sorted(salted_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").select("id", "value").collect()
    )


def test_median_is_exact_for_a_hot_key(spark):
    columns = (
        "if(id % 3 = 0, 0, id % 7) AS key",
        "nullif(double(hash(id) % 90), 4) AS value",
    )
    df = spark.range(999).selectExpr(*columns)
    expected = df.toPandas().groupby("key").value.median().to_dict()
    assert dict(exact_median(df, ["key"]).collect()) == expected


def test_ridge_per_key_merges_partial_aggregates_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(grouped_ridge, "PART_VALUES", 40)
    rng = np.random.default_rng(0)
    groups = {
        1: rng.normal(1e4, 1, (400, 5)),
        2: rng.normal(size=(3, 60)),
        3: np.ones((1, 2)),
    }
    records = [
        (key, row_no, values)
        for key, group in groups.items()
        for row_no, values in enumerate(group.tolist())
    ]
    df = spark.createDataFrame(records, "key long, row_no long, values array<double>")
    models = grouped_ridge.fit_ridge_per_key(df, "key", max_values=2000).collect()
    assert len(models) == len(groups)
    for key, weights, intercept in models:
        expected = brute.linear_weights("RID", groups[key][:, :-1], groups[key][:, -1])
        assert_close([*weights, intercept], np.append(*expected))


@pytest.mark.parametrize("step", [0.2, 0.01, 3, 50])
def test_shared_elimination_matches_separate_runs_per_size(step):
    def compute_importance(columns):
        return np.random.default_rng(columns).random(len(columns))

    def eliminate_to_size(size):
        remaining = list(range(23))
        while len(remaining) > size:
            num_to_keep = max(
                len(remaining) - max(int(step * 23 if step < 1 else step), 1), size
            )
            remaining = sorted(
                np.array(remaining)[
                    np.argsort(-compute_importance(remaining))[:num_to_keep]
                ]
            )
        return tuple(remaining)

    sizes = [1, 7, 8, 19, 23]
    assert eliminate_features(23, sizes, step, compute_importance) == {
        size: eliminate_to_size(size) for size in sizes
    }


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 30.0])
def test_bootstrap_counts_have_expected_mean_and_variance(mean):
    counts = pd.Series(
        poisson(uniform(np.arange(-20_000, 20_000), seed=1), np.full(1, mean))
    )
    assert_close([counts.mean(), counts.var()], [mean, min(mean, 4)], relative=0.03)
