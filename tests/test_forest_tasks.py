"""Tests for load balancing and batching of a forest's subtree tasks."""

from dataclasses import replace

import numpy as np
from pyspark.sql.functions import spark_partition_id

from tests.support.results import assert_close
from tests.test_learners import FOLDS, WIDTH, make_block, to_spark_rows
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.trees import forests
from winnowfit.operators.trees.crowns import ForestSpec, ForestVariant


def test_task_loads_are_balanced_when_tree_splits_are_skewed(spark, monkeypatch):
    monkeypatch.setattr(forests, "_BUNDLE_ROWS", 1)
    monkeypatch.setattr(forests.TreeBatch, "_partitions", lambda self, rows: 2)
    block = make_block(600)
    rows = to_spark_rows(spark, replace(block, y=block.y + 500 * (block.x[:, 1] > 5)))
    (tree_batch,) = forests.grow_tree_batches(
        rows, [ForestSpec(tuple(range(WIDTH)), 8, 1)]
    )
    loads = np.zeros(2)
    for partition_id, bundle_id in set(
        tree_batch._dealt_samples(rows).select(spark_partition_id(), "bundle").collect()
    ):
        bundle = tree_batch.bundles[bundle_id]
        loads[partition_id] += bundle.crown.trees.rows[bundle.cells].sum()
    assert loads.max() < 1.1 * loads.min()


def test_subtree_prediction_batches_rows_across_blocks(spark):
    block = make_block(300)
    forest = ForestSpec(
        tuple(range(WIDTH)), 2, 1, held_out=0, readings=(ForestVariant(2),)
    )
    rows = to_spark_rows(spark, block, partitions=6)
    traversals = spark.sparkContext.accumulator(0)
    (tree_batch,) = forests.grow_tree_batches(rows, [forest])

    class CountingBundle(forests._SubtreeBundle):
        def reader(self, subtrees):
            read = super().reader(subtrees)
            return lambda *args: traversals.add(1) or read(*args)

    tree_batch.bundles = [
        CountingBundle(bundle.crown, bundle.cells) for bundle in tree_batch.bundles
    ]
    actual = (
        forests.predict_forests([(tree_batch, tree_batch.subtrees(rows))], rows)
        .toPandas()
        .sort_values("row_id")
    )
    (expected,) = forests.predict_group(
        GroupRows.of(block, FOLDS), forest, 64, block.take(block.fold == 0)
    )
    assert traversals.value == len(tree_batch.bundles)
    assert_close(actual.y_pred, expected, 1e-12, 0)
