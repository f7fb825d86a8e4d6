"""Cross-validation fold assignment by ``row_id``."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    lit,
    md5,
    shiftright,
    substring,
    xxhash64,
)

from winnowfit.catalog import DEFAULT_FOLDS, DEFAULT_SEED
from winnowfit.errors import InvalidInput
from winnowfit.session import cached

# Each search pass counts rows in at most 2 ** _SEARCH_BITS + 1 buckets per fold.
_SEARCH_BITS = 11


def validate_fold_count(num_folds: int) -> None:
    if num_folds < 2:
        raise InvalidInput(f"cross-validation needs at least 2 folds, not {num_folds}")


def fold_hash(row_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return the seeded row ID hash that, modulo the fold count, gives a row's shuffled fold."""
    digest = md5(concat(row_id.cast("string"), lit(f":{seed}")))
    return conv(substring(digest, 1, 7), 16, 10).cast("int")


def hashed_fold(num_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> Column:
    """Assign a shuffled fold by hashing the row ID, which requires no pass over the data."""
    validate_fold_count(num_folds)
    return fold_hash(col("row_id"), seed) % num_folds


def compute_fold_offsets(num_rows: int, num_folds: int) -> list[int]:
    """Return the start offset of each non-empty fold after the first. Earlier folds absorb the remainder."""
    fold_size, remainder = divmod(num_rows, num_folds)
    offsets = (fold * fold_size + min(fold, remainder) for fold in range(1, num_folds))
    return [offset for offset in offsets if offset < num_rows]


def find_fold_boundaries(df: DataFrame, key: Column, num_folds: int) -> list[int]:
    """Return the ascending values of a unique integer key that split the rows into balanced folds.

    Avoids a global sort. Each pass counts rows per key range and narrows to the ranges containing
    the target offsets, so even 64-bit keys take at most six passes over one cached column.
    """
    with cached(df.select(key.cast("long").alias("key"))) as keys_df:
        return _find_keys_at_offsets(keys_df, num_folds)


def _find_keys_at_offsets(keys_df: DataFrame, num_folds: int) -> list[int]:
    num_rows, min_key, max_key = keys_df.agg(
        F.count("*"), F.min("key"), F.max("key")
    ).first()
    searches = [
        (offset, min_key, max_key)
        for offset in compute_fold_offsets(num_rows, num_folds)
    ]
    while ranges := {
        (low, high) for offset, low, high in searches if offset and low < high
    }:
        shift = max(
            max(high - low for low, high in ranges).bit_length() - _SEARCH_BITS, 0
        )
        range_filter = expr(
            " OR ".join(f"key BETWEEN {low} AND {high}" for low, high in ranges)
        )
        grouped = keys_df.filter(range_filter).groupBy(
            shiftright("key", shift).alias("bucket")
        )
        buckets = (
            grouped.agg(F.min("key"), F.max("key"), F.count("*"))
            .drop("bucket")
            .collect()
        )
        searches = [
            _narrow_search_range(*search, sorted(buckets)) for search in searches
        ]
    return [low for _, low, _ in searches]


def _narrow_search_range(
    offset: int, low: int, high: int, buckets: Sequence[tuple]
) -> tuple[int, int, int]:
    """Find the bucket in ``[low, high]`` containing ``offset``; return the offset within it and its bounds."""
    candidates = [bucket for bucket in buckets if low <= bucket[0] <= high]
    if not candidates:
        return offset, low, high
    bucket_offsets = [0, *accumulate(count for _, _, count in candidates)]
    index = bisect_right(bucket_offsets, offset) - 1
    return offset - bucket_offsets[index], candidates[index][0], candidates[index][1]


def balanced_fold(df: DataFrame, key: Column, num_folds: int) -> Column:
    """Assign contiguous folds in ``key`` order, with sizes differing by at most one row."""
    return sum(
        (
            (key >= boundary).cast("int")
            for boundary in find_fold_boundaries(df, key, num_folds)
        ),
        lit(0),
    )


def assign_folds(
    df: DataFrame, num_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each ``row_id`` a balanced, shuffled ``cv_fold`` and a contiguous ``tuning_fold``."""
    validate_fold_count(num_folds)
    # This hash is bijective on 64-bit integers, so distinct row IDs never collide.
    hashed_id = xxhash64(lit(seed), col("row_id").cast("long"))
    return df.select(
        "row_id",
        balanced_fold(df, hashed_id, num_folds).alias("cv_fold"),
        balanced_fold(df, col("row_id"), num_folds).alias("tuning_fold"),
    )
