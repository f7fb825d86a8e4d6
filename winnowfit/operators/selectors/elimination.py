"""Recursive feature elimination (Guyon et al. 2002)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from winnowfit.errors import InvalidInput
from winnowfit.functions.ranking import TIE_TOLERANCE
from winnowfit.operators.selectors.order import best_first


def eliminate_features(
    num_features: int,
    sizes: Sequence[int],
    step: float,
    importance_fn: Callable[[tuple[int, ...]], np.ndarray],
) -> dict[int, tuple[int, ...]]:
    """Select columns for each subset size by repeatedly refitting and dropping the least important features.

    ``step`` is the number of features dropped per iteration or, if below 1, a fraction of ``num_features``.
    The elimination paths for different sizes are identical until their final, truncated step, so all
    sizes share one sequence of fits.
    """
    if step <= 0:
        raise InvalidInput(f"the elimination step must be positive, not {step}")
    num_to_drop = max(int(step * num_features if step < 1 else step), 1)
    remaining = tuple(range(num_features))
    columns_by_size = {num_features: remaining}
    while len(remaining) > min(sizes):
        ranking = [
            remaining[index]
            for index in best_first(importance_fn(remaining), TIE_TOLERANCE)
        ]
        next_size = max(len(remaining) - num_to_drop, 0)
        for size in sizes:
            if next_size <= size < len(remaining):
                columns_by_size[size] = tuple(sorted(ranking[:size]))
        remaining = tuple(sorted(ranking[:next_size]))
    return {size: columns_by_size[size] for size in sizes}
