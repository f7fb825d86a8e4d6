"""Mutual information with the target over exact equal-frequency bins.

Bin edges are order statistics. Once they are computed, one more pass counts the rows per feature,
feature bin and target bin. Only counts leave the executors; no feature values are shuffled.
"""

from __future__ import annotations

import numpy as np

from winnowfit.operators.blocks import Block
from winnowfit.operators.order_statistics import compute_order_statistics
from winnowfit.operators.rows import Rows


def compute_binned_mutual_information(
    rows: Rows, num_bins: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's non-empty bin count and its mutual information with the target, in nats.

    Bins are assigned by the fraction of strictly smaller values, so ties fall in the same bin.
    """
    bin_edges = compute_order_statistics(
        rows, [-(-rows.count * i // num_bins) for i in range(1, num_bins)]
    )
    offsets = np.arange(rows.width)[:, None] * num_bins**2
    num_cells = rows.width * num_bins**2

    def compute_joint_counts(block: Block) -> np.ndarray:
        bin_ids = np.stack(
            [
                edges.searchsorted(column)
                for edges, column in zip(bin_edges, [*block.x.T, block.y])
            ]
        )
        return np.bincount(
            (offsets + bin_ids[:-1] * num_bins + bin_ids[-1]).ravel(),
            minlength=num_cells,
        )

    joint = (
        rows.total(compute_joint_counts, 8 * num_cells)
        .reshape(-1, num_bins, num_bins)
        .astype(float)
    )
    feature_marginal = joint.sum(axis=2, keepdims=True)
    target_marginal = joint.sum(axis=1, keepdims=True)
    lift = np.divide(
        joint * rows.count,
        feature_marginal * target_marginal,
        out=np.ones_like(joint),
        where=joint > 0,
    )
    mutual_info = (joint * np.log(lift)).sum(axis=(1, 2)) / rows.count
    return np.count_nonzero(feature_marginal, axis=(1, 2)), mutual_info.clip(0)
