"""Tests that kernel fits compute the kernel matrix in small row tiles, regardless of block size."""

import tracemalloc

from tests.test_learners import FOLDS, WIDTH, make_block
from winnowfit.operators.group_rows import GroupRows
from winnowfit.operators.regressors import get_regressor


def test_peak_memory_is_below_full_kernel_matrix_size():
    rows = GroupRows.of(make_block(20_000), FOLDS)
    regressor = get_regressor("SVR")
    num_centres = 256
    tracemalloc.start()
    try:
        regressor.learner.fit(
            rows,
            [regressor.trial(range(WIDTH), {"centres": num_centres})],
            range(FOLDS),
        )(rows.block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * num_centres * rows.count
