"""Tests for learner correctness across partitionings and on skewed or degenerate data."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression

from tests.support import brute_force as brute
from tests.support.results import assert_close
from winnowfit.catalog import ALGORITHMS, GRIDS, METHODS
from winnowfit.errors import InvalidInput
from winnowfit.operators import partials
from winnowfit.operators.blocks import HOLDOUT, Block
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.order_statistics import compute_order_statistics
from winnowfit.operators.regressors import Regressor, get_regressor, search_grids
from winnowfit.operators.regressors.base import get_folds_with_holdout
from winnowfit.operators.regressors.estimators import EstimatorLearner
from winnowfit.operators.rows import SparkRows
from winnowfit.operators.selectors import SELECTORS, SelectionSettings, boruta, relief
from winnowfit.operators.state import RowState
from winnowfit.operators.trees import crowns, forests
from winnowfit.operators.trees.binning import Quantizer
from winnowfit.operators.trees.nodes import TreeLimits
from winnowfit.operators.trees.splits import TreeSample, SplitRule

FOLDS, WIDTH = 2, 5


def make_block(num_rows, seed=0, held_out=False, copies=0):
    """Build a block with low-cardinality features so binning is lossless. The first ``copies`` rows are duplicates."""
    rng = np.random.default_rng(seed)
    x = rng.integers(-8, 9, (num_rows, WIDTH)).astype(float)
    y = x[:, 0] + 0.3 * x[:, 2] ** 2 + rng.normal(size=num_rows)
    x[:copies], y[:copies] = 1, 1.3
    return Block(
        np.arange(num_rows) * 7 - 50,
        np.full(num_rows, HOLDOUT) if held_out else np.arange(num_rows) % FOLDS,
        y,
        x,
    )


def to_spark_rows(spark, block, partitions=3):
    df = spark.createDataFrame(pa.Table.from_batches([block.to_arrow()])).repartition(
        partitions, "row_id"
    )
    return SparkRows(WIDTH, FOLDS, df, partitions)


def predictions(train_rows, scoring_rows, regressor, params=None):
    predictions_df = regressor.learner.predictions(
        train_rows, scoring_rows, [regressor.trial(range(WIDTH), params)]
    )
    return (
        predictions_df.toPandas()
        .set_index(["fold", "row_id"], verify_integrity=True)
        .sort_index()
        .y_pred
    )


@pytest.mark.parametrize(
    "limits",
    [TreeLimits(), TreeLimits(max_depth=4, min_leaf=7), TreeLimits(min_split=30)],
)
def test_split_rule_matches_reference_tree(limits):
    block = make_block(300, copies=20)
    codes = (block.x + 8).astype(np.uint8)
    y = np.rint(block.y * 1e5)
    sample = TreeSample(np.zeros(300, int), np.ones(300), y, codes)
    tree = SplitRule(WIDTH, WIDTH, limits).grow(
        sample, np.ones(1, np.uint64), np.zeros(1)
    )
    assert_close(
        tree.predict(codes)[0], brute.Tree(block.x, y, **vars(limits))(block.x)
    )


def make_edge_case_block(num_rows):
    """Build a block with extreme magnitudes, one-third duplicates, adjacent doubles, signed zeros and a constant."""
    rng = np.random.default_rng(0)
    columns = [
        rng.choice([-1, 1], num_rows) * 10.0 ** rng.uniform(-300, 100, num_rows),
        np.where(rng.random(num_rows) < 1 / 3, 0.25, rng.normal(size=num_rows)),
        1 + rng.integers(0, 40, num_rows) * 2.0**-52,
        rng.choice([-5e-324, -0.0, 0.0, 5e-324], num_rows),
        np.full(num_rows, 7.0),
    ]
    return replace(make_block(num_rows), x=np.column_stack(columns))


@pytest.mark.parametrize("count", [1, 11, 5000])
def test_order_statistics_are_exact(spark, count):
    block = make_edge_case_block(count)
    ranks = np.linspace(1, count, 15).astype(int)
    expected = np.sort(np.column_stack([block.x, block.y]), axis=0)[ranks - 1].T
    rows = to_spark_rows(spark, block) if count > 100 else GroupRows.of(block, FOLDS)
    assert (compute_order_statistics(rows, ranks) == expected).all()
    with pytest.raises(InvalidInput):
        compute_order_statistics(rows, [count + 1])


def test_bins_are_balanced_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [
            rng.lognormal(0, 4, (20_000, 3)),
            10.0 ** rng.integers(-9, 9, 20_000),
            np.ones(20_000),
        ]
    )
    block = replace(make_block(20_000), x=x)
    codes = Quantizer.fit(to_spark_rows(spark, block), 32).codes(x)
    assert (codes == Quantizer.fit(GroupRows.of(block, FOLDS), 32).codes(x)).all()
    assert_close(
        np.bincount(codes[:, 0]).cumsum() / len(x),
        np.arange(1, 33) / 32,
        absolute=0.25 / 32,
    )
    assert list(codes.max(axis=0)) == [31, 31, 31, 17, 0]


@pytest.mark.parametrize(
    ("point", "limits"),
    [
        ({"max_depth": 3, "leaf_penalty": 1.0}, {"max_depth": 3, "penalty": 1}),
        (
            {"max_depth": 4, "max_leaf_nodes": 5, "min_samples_leaf": 20},
            {"max_leaves": 5, "min_leaf": 20},
        ),
        (
            {"max_depth": 0, "max_leaf_nodes": 31, "min_samples_leaf": 5},
            {"max_leaves": 31, "min_leaf": 5},
        ),
    ],
)
def test_boosting_matches_reference_implementation(spark, point, limits):
    block = make_block(400)
    regressor = get_regressor("GBR")
    trial = regressor.trial(
        range(WIDTH), point | {"n_estimators": 4, "learning_rate": 0.3}
    )
    predictor = regressor.learner.fit(to_spark_rows(spark, block), [trial], [HOLDOUT])
    (predicted,) = predictor(replace(block, fold=np.full(400, HOLDOUT)))
    assert_close(
        predicted,
        brute.Boosting(block.x, block.y, 4, 0.3, **limits)(block.x),
        absolute=1e-3,
    )


@pytest.mark.parametrize(
    ("algo", "point"),
    [("GBR", {}), ("AD", {}), ("GBR", {"max_depth": 0, "max_leaf_nodes": 6})],
)
def test_boosting_on_shuffled_histograms_matches_local_boosting(
    spark, monkeypatch, algo, point
):
    monkeypatch.setattr(partials, "COLLECTED_BYTES", 0)
    block = make_block(9000, copies=3000)
    regressor = get_regressor(algo)
    trials = [
        regressor.trial(
            range(WIDTH), point | {"n_estimators": 4, "learning_rate": rate}
        )
        for rate in (0.1, 1.0)
    ]
    backends = to_spark_rows(spark, block), GroupRows.of(block, FOLDS)
    distributed, local = (
        regressor.learner.fit(rows, trials, range(FOLDS))(block) for rows in backends
    )
    assert (distributed == local).all()


def test_state_survives_the_loss_of_all_cached_partitions(spark):
    block = make_block(50)
    with RowState(
        to_spark_rows(spark, block), lambda batch: batch.y[:, None], save_every=2
    ) as state:
        for _ in range(5):
            state.update(lambda batch: 2 * batch.state)
            state.saved.blocks.unpersist(blocking=True)
        assert (
            state.saved.blocks.isCheckpointed()
            and not state.saved.blocks.isLocallyCheckpointed()
        )
        assert_close(
            state.rows.total(lambda batch: batch.state.sum(), 8), 32 * block.y.sum()
        )


@pytest.mark.parametrize(
    ("algo", "exact"), [("DTR", brute.Tree), ("RFR", partial(brute.Forest, trees=8))]
)
def test_partitioned_forest_handles_many_duplicate_rows(
    spark, monkeypatch, algo, exact
):
    monkeypatch.setattr(crowns, "CELL_ROWS", 300)
    train = make_block(2400, copies=800)
    test = make_block(1200, seed=1, held_out=True, copies=400)
    rows = to_spark_rows(spark, train)
    params = {"n_estimators": 8} if algo == "RFR" else {}
    predicted = predictions(
        rows, rows.followed_by(to_spark_rows(spark, test)), get_regressor(algo), params
    )
    assert len(predicted) == len(train) + len(test)
    errors = [
        brute.compute_metrics(test.y, y_pred)[1]
        for y_pred in (predicted[HOLDOUT].values, exact(train.x, train.y)(test.x))
    ]
    assert_close(*errors, relative=0.1)


def test_replicating_hot_subtree_preserves_predictions(spark, monkeypatch):
    rows = to_spark_rows(spark, make_block(150))
    test = to_spark_rows(spark, make_block(900, seed=1, held_out=True))
    expected = predictions(rows, rows.followed_by(test), get_regressor("DTR"))
    monkeypatch.setattr(crowns, "CELL_ROWS", 200)
    assert predictions(rows, rows.followed_by(test), get_regressor("DTR")).equals(
        expected
    )


@pytest.mark.parametrize("cell_rows", [150, 500])
def test_holdout_rows_do_not_affect_forest(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(crowns, "CELL_ROWS", cell_rows)
    rows = to_spark_rows(spark, make_block(280))
    test = make_block(2000, seed=1, held_out=True)
    subset_predictions, full_predictions = (
        predictions(
            rows,
            rows.followed_by(to_spark_rows(spark, holdout)),
            get_regressor("RFR"),
            {"n_estimators": 9},
        )
        for holdout in (test.take(slice(5)), test)
    )
    assert_close(
        full_predictions[subset_predictions.index], subset_predictions, absolute=1e-12
    )


def test_importance_includes_splits_above_subtrees(spark, monkeypatch):
    monkeypatch.setattr(crowns, "CELL_ROWS", 500)
    block = make_block(2000)
    importance = forests.compute_forest_importance(
        to_spark_rows(spark, block), range(WIDTH), trees=16
    )
    assert_close(
        importance, brute.Forest(block.x, block.y, trees=8).importance(), absolute=0.03
    )


def test_forest_is_independent_of_task_size(spark, monkeypatch):
    block = make_block(900, copies=300)
    regressor = get_regressor("RFR")
    grid_points = [
        {},
        {"max_depth": 2},
        {"min_samples_split": 90},
        {"max_features": "sqrt", "min_samples_leaf": 2},
    ]
    trials = [
        regressor.trial(range(WIDTH), {"n_estimators": 4 + i} | params)
        for i, params in enumerate(grid_points)
    ]
    local_predictions = regressor.learner.fit(
        GroupRows.of(block, FOLDS), trials, range(FOLDS)
    )(block)
    importance = forests.compute_forest_importance(
        GroupRows.of(block, FOLDS), range(WIDTH), trees=16
    )

    monkeypatch.setattr(crowns, "CELL_ROWS", 25)
    monkeypatch.setattr(forests, "GROVE_ROWS", 14 * len(block))
    rows = to_spark_rows(spark, block)
    actual = regressor.learner.predict_folds(
        rows, rows, trials, range(FOLDS)
    ).toPandas()
    assert_close(
        actual.pivot(index="trial", columns="row_id", values="y_pred"),
        local_predictions,
        1e-12,
        0,
    )
    assert_close(
        forests.compute_forest_importance(rows, range(WIDTH), trees=16),
        importance,
        1e-11,
        0,
    )


def test_pruned_forest_matches_forest_grown_with_same_limits():
    rows = GroupRows.of(make_block(300), FOLDS)
    regressor = get_regressor("RFR")
    full, small = (
        regressor.trial(range(WIDTH), params)
        for params in ({}, {"n_estimators": 7, "max_depth": 3})
    )
    pruned, grown = (
        regressor.learner.fit(rows, trials, range(FOLDS))(rows.block)[-1]
        for trials in ([full, small], [small])
    )
    assert (pruned == grown).all()


def test_boruta_with_precomputed_forests_matches_sequential_run(spark):
    block = make_block(400)
    backends = to_spark_rows(spark, block), GroupRows.of(block, FOLDS)
    precomputed, sequential = (
        boruta.run_boruta(rows, trees=12, max_forests=20, seed=1) for rows in backends
    )
    assert_close(list(vars(precomputed).values()), list(vars(sequential).values()))
    assert (
        list(precomputed.decision[[0, 2]]) == [0, 0] and precomputed.forests.min() < 20
    )


@pytest.mark.parametrize(
    ("algo", "point"), [("MLP", {"max_iter": 40}), ("SVR", {"centres": 60})]
)
def test_model_is_independent_of_partitioning(spark, algo, point):
    block = make_block(2500)
    regressor = get_regressor(algo)
    trial = regressor.trial(range(WIDTH), point)
    backends = (to_spark_rows(spark, block), GroupRows.of(block, FOLDS))
    assert_close(
        *(
            regressor.learner.fit(rows, [trial], range(FOLDS))(block)
            for rows in backends
        ),
        absolute=1e-3,
    )
    assert (
        trial.record.items()
        >= (point | ({"passes": 40} if algo == "MLP" else {})).items()
    )


@pytest.mark.parametrize(("bucket_rows", "precision"), [(400, 0.02), (60, 0)])
def test_relief_is_exact_with_single_bucket_or_zero_tolerance(
    spark, monkeypatch, bucket_rows, precision
):
    monkeypatch.setattr(relief, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(relief, "WAVE_ROWS", 150)
    block = make_block(400, copies=130)
    assert_close(
        relief.compute_relief_weights(to_spark_rows(spark, block), 10, precision),
        brute.relief(block.x, block.y, 10),
    )


def test_relief_with_multiple_buckets_converges_within_tolerance(spark, monkeypatch):
    monkeypatch.setattr(relief, "BUCKET_ROWS", 500)
    monkeypatch.setattr(relief, "WAVE_ROWS", 500)
    block = make_block(3000)
    expected = brute.relief(block.x, block.y)
    assert_close(
        relief.compute_relief_weights(to_spark_rows(spark, block)),
        expected,
        absolute=0.08 * expected.max(),
    )


def test_spark_ml_estimator_runs_on_the_same_folds(spark):
    regressor = Regressor(
        "GLM",
        EstimatorLearner(LinearRegression),
        {"solver": "normal"},
        {"regParam": (50.0, 0.0)},
    )
    rows = to_spark_rows(spark, make_block(200))
    scoring_rows = rows.followed_by(
        to_spark_rows(spark, make_block(30, seed=1, held_out=True))
    )
    assert_close(
        predictions(rows, scoring_rows, regressor),
        predictions(rows, scoring_rows, get_regressor("LR")),
    )
    (search,) = search_grids(rows, regressor.learner, [(regressor, range(WIDTH))])
    assert search.best.params["regParam"] == 0


@pytest.mark.parametrize("algo", ALGORITHMS)
def test_predictions_are_invariant_to_large_feature_offset(algo):
    block = make_block(40)
    regressor = get_regressor(algo)
    baseline, shifted = (
        regressor.learner.fit(
            GroupRows.of(rows, FOLDS), [regressor.trial(range(WIDTH))], range(FOLDS)
        )(rows)
        for rows in (block, replace(block, x=block.x + 1e9))
    )
    assert_close(shifted, baseline, absolute=1e-3)


@pytest.mark.parametrize("algo", GRIDS)
def test_grid_search_runs_on_group_rows(algo):
    regressor = get_regressor(algo)
    (search,) = search_grids(
        GroupRows.of(make_block(100), FOLDS),
        regressor.learner_for(tune=True),
        [(regressor, [0, 2])],
    )
    assert np.isfinite(search.mean_r2).all() and search.mean_r2.max() > 0


EDGE_CASE_BLOCKS = {
    "constant target": replace(make_block(12), y=np.full(12, 0.1)),
    "constant features": replace(make_block(12), x=np.full((12, WIDTH), 0.1)),
    "nearly all copies": make_block(12, copies=11),
}


@pytest.mark.filterwarnings("error::RuntimeWarning")
@pytest.mark.parametrize("case", EDGE_CASE_BLOCKS)
@pytest.mark.parametrize("algo", ALGORITHMS)
def test_regressors_handle_degenerate_data(algo, case):
    rows = GroupRows.of(EDGE_CASE_BLOCKS[case], FOLDS)
    regressor = get_regressor(algo)
    (predicted,) = regressor.learner.fit(
        rows, [regressor.trial(range(WIDTH))], get_folds_with_holdout(rows)
    )(rows.block)
    assert_close(
        predicted,
        np.full(12, rows.block.y.mean()),
        absolute=0.1 + 30 * rows.block.y.std(),
    )


@pytest.mark.filterwarnings("error::RuntimeWarning")
@pytest.mark.parametrize("case", EDGE_CASE_BLOCKS)
@pytest.mark.parametrize("method", METHODS)
def test_selectors_handle_degenerate_data(method, case):
    feature_sets = SELECTORS[method](
        GroupRows.of(EDGE_CASE_BLOCKS[case]), SelectionSettings(sizes=[2])
    )
    assert len(set(feature_sets[2])) == (
        0 if case.startswith("constant") and method == "mrmr" else 2
    )


@pytest.mark.parametrize(
    "method", ["randomforest", "lgbm", "informationgain", "relieff", "rfe_rf", "boruta"]
)
def test_nonlinear_selectors_find_uncorrelated_informative_feature(method):
    assert set(
        SELECTORS[method](GroupRows.of(make_block(500)), SelectionSettings(sizes=[2]))[
            2
        ]
    ) == {0, 2}
