"""Tests for the shuffle data a forest writes to executor disks during training and prediction."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support.results import assert_close
from tests.test_learners import FOLDS, WIDTH, make_block, to_spark_rows
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.regressors import get_regressor
from winnowfit.operators.trees import forests
from winnowfit.operators.trees.crowns import ForestSpec


def test_subtrees_train_and_predict_in_same_task(spark, monkeypatch):
    block = make_block(300)
    regressor = get_regressor("RFR")
    trials = [regressor.trial(range(WIDTH), {"n_estimators": 3})]
    rows = to_spark_rows(spark, block)
    expected = regressor.learner.fit(GroupRows.of(block, FOLDS), trials, range(FOLDS))(
        block
    )
    monkeypatch.setattr(
        forests.TreeBatch,
        "subtrees",
        lambda *_: pytest.fail("the subtrees were made a table"),
    )
    predictions_df = regressor.learner.predict_folds(
        rows, rows, trials, range(FOLDS)
    ).toPandas()
    assert_close(
        predictions_df.pivot(index="trial", columns="row_id", values="y_pred"),
        expected,
        1e-12,
        0,
    )


def test_sampled_rows_shuffle_less_than_one_byte_per_feature(spark):
    block = replace(
        make_block(4000),
        x=np.random.default_rng(0).integers(0, 32, (4000, 40)).astype(float),
    )
    rows = replace(to_spark_rows(spark, block, partitions=1), width=40)
    (tree_batch,) = forests.grow_tree_batches(
        rows, [ForestSpec(tuple(range(40)), 1, 1, bootstrap=False)]
    )
    (payload_bytes,) = (
        tree_batch._dealt_samples(rows).select(F.sum(length("payload"))).first()
    )
    assert payload_bytes < 0.9 * block.x.size
