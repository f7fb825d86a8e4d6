"""Tests that per-task input for merging a wide table's cross-products does not grow with the partition count."""

import pickle

import numpy as np
import pytest

from winnowfit.operators import partials
from winnowfit.operators.moments import Moments


def test_moments_serialize_losslessly_as_triangular_matrix():
    values = np.random.default_rng(0).normal(1e6, 3, (50, 201))
    moments = (Moments.of(values[:20]) + Moments.of(values[20:])).rescaled(
        values[0], values[1]
    )
    serialized = pickle.dumps(moments)
    assert len(serialized) < 0.55 * Moments.size(200)
    assert np.array_equal(pickle.loads(serialized).scatter, moments.scatter)


@pytest.mark.parametrize("splits", [12, 30])
def test_merge_fan_in_is_bounded_for_large_partial_aggregates(
    spark, monkeypatch, splits
):
    df = spark.range(splits, numPartitions=splits)
    fan_ins = []
    original_repartition = type(df).repartitionById

    def repartition_spy(partials_df, num_partitions, partition_col):
        fan_ins.extend(
            count for _, count in partials_df.groupBy(partition_col).count().collect()
        )
        return original_repartition(partials_df, num_partitions, partition_col)

    monkeypatch.setattr(type(df), "repartitionById", repartition_spy)
    totals = partials.aggregate_by_key(
        df, splits, lambda batches: [(0, 1) for _ in batches], 5 * Moments.size(840)
    )
    assert totals == {0: splits} and max(fan_ins) <= 8
