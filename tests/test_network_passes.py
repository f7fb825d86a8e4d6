"""Tests that networks on the same features share training passes and match individually trained networks."""

import numpy as np

from tests.support.results import assert_close
from tests.test_learners import FOLDS, WIDTH, make_block
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.passes import TaskBlocks
from winnowfit.operators.regressors import network, get_regressor

GRID_POINTS = [
    {"hidden_layers": "8", "max_iter": 150},
    {"hidden_layers": "8", "max_iter": 150, "activation": "tanh"},
    {"hidden_layers": "4,4", "max_iter": 20},
]


def test_networks_share_passes_over_float32_blocks(monkeypatch):
    rows = GroupRows.of(make_block(400), FOLDS)
    regressor = get_regressor("MLP")
    trials = [regressor.trial(range(WIDTH), params) for params in GRID_POINTS]
    expected = [
        regressor.learner.fit(rows, [trial], range(FOLDS))(rows.block)[0]
        for trial in trials
    ]
    original_totals = TaskBlocks.totals
    blocks_read = []
    monkeypatch.setattr(
        TaskBlocks,
        "totals",
        lambda self, *args: blocks_read.extend(self.blocks)
        or original_totals(self, *args),
    )
    trials = [regressor.trial(range(WIDTH), params) for params in GRID_POINTS]
    assert_close(
        regressor.learner.fit(rows, trials, range(FOLDS))(rows.block),
        expected,
        1e-12,
        0,
    )
    assert [trial.facts["passes"] for trial in trials] == [150, 150, 20]
    assert [block.x.dtype for block in blocks_read] == [np.float32] * 2


def test_each_row_is_scored_only_by_its_fold_network(monkeypatch):
    rows = GroupRows.of(make_block(100), FOLDS)
    regressor = get_regressor("MLP")
    predictor = regressor.learner.fit(
        rows, [regressor.trial(range(WIDTH), GRID_POINTS[-1])], range(FOLDS)
    )
    original_forward = network._Architecture.forward
    outputs = []
    monkeypatch.setattr(
        network._Architecture,
        "forward",
        lambda *args: outputs.append(original_forward(*args)) or outputs[-1],
    )
    predictor(rows.block)
    assert sum(layers[-1].size for layers in outputs) == rows.count
