"""Tests that tree training collects only a few values per node to the driver, not full histograms or counts."""

import pickle

from tests.test_learners import FOLDS, WIDTH, make_block
from winnowfit.operators import partials
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.passes import TaskBlocks
from winnowfit.operators.regressors import get_regressor


def test_median_trees_collect_medians_instead_of_raw_counts(monkeypatch):
    collected = []
    original_totals = TaskBlocks.totals
    regressor = get_regressor("DTR")

    def record_totals(self, block_fn, size, finish=partials.unchanged):
        collected.append(original_totals(self, block_fn, size, finish))
        return collected[-1]

    monkeypatch.setattr(TaskBlocks, "totals", record_totals)
    trial = regressor.trial(
        range(WIDTH),
        {"criterion": "absolute_error", "max_depth": 8, "min_samples_leaf": 2},
    )
    regressor.tuned_learner.fit(
        GroupRows.of(make_block(1000), FOLDS), [trial], range(FOLDS)
    )
    assert max(len(pickle.dumps(result)) for result in collected) < 2**16
