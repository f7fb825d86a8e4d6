"""Feature importances from gradient-boosted trees with leaf-wise (best-first) growth."""

from __future__ import annotations

import numpy as np

from winnowfit.catalog import DEFAULT_BINS
from winnowfit.operators.blocks import HOLDOUT
from winnowfit.operators.regressors.boosting import fit_gradient_boosting
from winnowfit.operators.rows import Rows

# Hyperparameters of the ensemble used to compute importances. Tree depth is unlimited.
LEAF_WISE_BOOSTING_PARAMS = {
    "n_estimators": 100,
    "learning_rate": 0.1,
    "max_leaf_nodes": 31,
    "min_samples_leaf": 20,
}


def compute_boosting_importances(
    rows: Rows, max_bins: int = DEFAULT_BINS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's split count and total gain (reduction in squared error)."""
    params = LEAF_WISE_BOOSTING_PARAMS | {"max_bins": max_bins}
    ensemble = fit_gradient_boosting(rows, params, [params["learning_rate"]], [HOLDOUT])
    features = np.concatenate(
        [stage.feature[stage.gain > 0] for stage in ensemble.stages]
    )
    gains = np.concatenate([stage.gain[stage.gain > 0] for stage in ensemble.stages])
    return (
        np.bincount(features, None, rows.width),
        np.bincount(features, gains, rows.width) * ensemble.coding.unit**2,
    )
