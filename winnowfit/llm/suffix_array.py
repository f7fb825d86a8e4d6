"""Suffix array construction and binary search over one shard of words (Manber and Myers, 1993)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class SuffixArray:
    """Suffix array over non-negative ``tokens``, which must end in a unique sentinel token."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def narrow(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Search for all suffixes of ``query`` at once, extending matches by one token until none remain.

        Yields the match length, the start indices of the suffixes that still match, and their half-open
        ranges in ``order``. Negative tokens never match, and the query must end with one.
        """
        starts = np.flatnonzero(query >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            token = query[starts + depth]
            low = self._first_at_least(token, depth, low, high)
            high = self._first_at_least(token + 1, depth, low, high)
            matched = low < high
            starts = starts[matched]
            low = low[matched]
            high = high[matched]
            depth = depth + 1
            yield depth, starts, low, high

    def _first_at_least(
        self, token: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[middle] + depth] < token[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(tokens)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = tokens.astype(np.int64) * (int(tokens.max()) + 1) + np.roll(tokens, -1)
    prefix_length = 2
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) > 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order
