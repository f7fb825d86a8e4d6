"""Tests that disk usage, per-task data size and task count stay bounded regardless of training duration."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext, TaskContext

from tests.support.results import assert_close
from tests.test_learners import FOLDS, WIDTH, make_block, to_spark_rows
from winnowfit.operators import partials
from winnowfit.operators import rows as rows_module
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.passes import TaskBlocks
from winnowfit.operators.regressors import boosting, get_regressor
from winnowfit.operators.state import RowState
from winnowfit.operators.trees import crowns, forests, histograms, nodes
from winnowfit.operators.trees.binning import Quantizer
from winnowfit.operators.trees.nodes import TreeLimits
from winnowfit.session import get_shared_dir
from winnowfit.sources.samples import Dataset


def test_histogram_shuffle_size_per_pass_is_bounded_across_tasks(monkeypatch):
    monkeypatch.setattr(crowns, "SHALLOW_ROWS_PER_LEAF", 1)
    block, shuffle_sizes = make_block(500), []
    quantizer = Quantizer.fit(GroupRows.of(block, FOLDS))
    forest_spec = crowns.ForestSpec(
        tuple(range(WIDTH)), 20, 1, limits=TreeLimits(max_depth=4), shadows=(0, 1)
    )

    class HighParallelismBlocks(TaskBlocks):
        tasks = 10_000

        def totals(self, block_fn, size, finish):
            shuffle_sizes.append(self.tasks * size)
            return super().totals(block_fn, size, finish)

    baseline, high_parallelism = (
        crowns.TopTrees(0, forest_spec, np.arange(20), quantizer, len(block))
        for _ in range(2)
    )
    crowns.split_oversized_leaves(TaskBlocks([quantizer.coded(block)]), [baseline])
    crowns.split_oversized_leaves(
        HighParallelismBlocks([quantizer.coded(block)]), [high_parallelism]
    )
    assert max(shuffle_sizes) < 1.1 * 2**30
    assert (
        baseline.trees.predict(quantizer.codes(block.x))
        == high_parallelism.trees.predict(quantizer.codes(block.x))
    ).all()


def test_adaboost_draws_one_sample_per_stage(monkeypatch):
    sampled_stages = []
    original_uniform = boosting.uniform
    regressor = get_regressor("AD")
    monkeypatch.setattr(
        boosting,
        "uniform",
        lambda ids, stage: sampled_stages.append(stage) or original_uniform(ids, stage),
    )
    regressor.learner.fit(
        GroupRows.of(make_block(300), FOLDS),
        [regressor.trial(range(WIDTH), {"n_estimators": 3})],
        [0, 1],
    )
    assert sampled_stages == [0, 1, 2]


@pytest.mark.parametrize("algo", ["AD", "GBR", "XGB"])
@pytest.mark.parametrize("width", [4, 5])
def test_large_leaf_code_path_does_not_change_predictions(monkeypatch, algo, width):
    rows = GroupRows.of(make_block(40_000, copies=9000), FOLDS)
    regressor = get_regressor(algo)
    predictions = []
    for row_threshold in (0, np.inf):
        monkeypatch.setattr(histograms, "LARGE_LEAF_ROWS", row_threshold)
        monkeypatch.setattr(nodes, "_MANY_ROWS", row_threshold)
        predictions.append(
            regressor.learner.fit(
                rows, [regressor.trial(range(width), {"n_estimators": 3})], [0, 1]
            )(rows.block)
        )
    assert np.array_equal(*predictions)


def test_retains_only_latest_checkpoint(spark):
    block, checkpoint_dirs = make_block(50), []
    with RowState(
        to_spark_rows(spark, block), lambda row_block: row_block.y[:, None]
    ) as state:
        for _ in range(3):
            state.update(lambda row_block: 2 * row_block.state)
            checkpoint_dirs.append(
                Path(urlparse(state.saved.blocks.getCheckpointFile()).path)
            )
        assert [path.exists() for path in checkpoint_dirs] == [False, False, True]
        state.rows.release()
        assert state.rows.total(
            lambda row_block: row_block.state.sum(), 8
        ) == pytest.approx(8 * block.y.sum())
    assert not checkpoint_dirs[-1].exists()


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_tree_batches_clean_up_shuffle_files_and_stale_votes(spark, monkeypatch):
    block = make_block(300)
    regressor = get_regressor("RFR")
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    trials = [
        regressor.trial(range(WIDTH), {"n_estimators": num_trees})
        for num_trees in (3, 5)
    ]
    expected = regressor.learner.fit(GroupRows.of(block, FOLDS), trials, range(FOLDS))(
        block
    )
    monkeypatch.setattr(forests, "GROVE_ROWS", 2 * len(block))
    rows = to_spark_rows(spark, block)
    Quantizer.fit(rows)
    initial_shuffle_files = list_shuffle_files(spark)
    initial_vote_paths = set(shared_dir.glob("votes-*"))
    predictions_df = regressor.learner.predict_folds(
        rows, rows, trials, range(FOLDS)
    ).toPandas()
    assert list_shuffle_files(spark) <= initial_shuffle_files
    assert len(set(shared_dir.glob("votes-*")) - initial_vote_paths) == FOLDS
    assert_close(
        predictions_df.pivot(index="trial", columns="row_id", values="y_pred"),
        expected,
        1e-12,
        0,
    )


@pytest.mark.parametrize("count", [300_000, 3_000_000])
def test_boosting_partition_count_is_capped_regardless_of_default_parallelism(
    spark, monkeypatch, count
):
    rows = replace(
        to_spark_rows(spark, make_block(200), partitions=128), known_count=count
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 100)
    with histograms.create_quantized_state(
        rows, TreeLimits(max_depth=3), lambda row_block: row_block.y[:, None]
    ) as state:
        assert state.rows.blocks.getNumPartitions() == 16


@pytest.mark.parametrize(
    ("kept", "is_cached"), [("id < 100", False), ("id % 10 = 0", True)]
)
def test_rows_are_cached_only_if_their_largest_partition_is_small(
    spark, monkeypatch, kept, is_cached
):
    monkeypatch.setattr(rows_module, "CACHED_PARTITION_CELLS", 50)
    df = (
        spark.range(1000, numPartitions=10)
        .where(kept)
        .selectExpr("id AS row_id", "id % 7 AS x", "id AS y")
    )
    with rows_module.open_rows(Dataset.from_label_block(df, label_count=1)) as rows:
        assert (rows.count, rows.frame.is_cached) == (100, is_cached)


def test_large_partial_results_are_merged_in_one_task_per_key(spark):
    def emit_partials(batches):
        return [(key, 1) for _ in batches for key in range(-1, 11)]

    def get_partition_id(total):
        return TaskContext.get().partitionId()

    partition_by_key = partials.aggregate_by_key(
        spark.range(4, numPartitions=4), 4, emit_partials, 2**29, get_partition_id
    )
    assert len(set(partition_by_key.values())) == 12


def test_compressed_rows_are_scanned_once_and_lossless(spark):
    block = make_block(300)
    rows_scanned = spark.sparkContext.accumulator(0)
    uncompressed_rows = to_spark_rows(spark, block)
    instrumented_df = uncompressed_rows.flat_map(
        lambda row_block: rows_scanned.add(len(row_block)) or [row_block.to_arrow()],
        block.SCHEMA,
    )
    with replace(uncompressed_rows, frame=instrumented_df).compressed() as rows:
        result = (
            rows.select([3, 1])
            .total(lambda row_block: row_block, block.x.nbytes)
            .in_id_order()
        )
    assert rows_scanned.value == len(block)
    assert np.array_equal(result.x, block.x[:, [3, 1]]) and np.array_equal(
        result.y, block.y
    )
