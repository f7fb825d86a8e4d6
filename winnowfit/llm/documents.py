"""Helpers for reading documents and joining results back to them while shuffling as little text as possible."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    struct,
    translate,
    xxhash64,
)

from winnowfit.session import checkpoint

# Non-null composite join key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ["key_id", "key_hash"]
ROW_KEY_SCHEMA = "key_id long, key_hash long"

# Broadcast size limits: the number of row keys, and the number of 64-bit words in the Bloom filter.
BROADCAST_KEYS = 2**19
SIEVE_WORDS = 2**20

_KEYS_PER_BITMAP_WORD = 32


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> dict[str, Column]:
    doc_id = col("doc_id").cast("long")
    return {
        "key_id": coalesce(doc_id, lit(0)),
        "key_hash": xxhash64(doc_id, text_or_empty()),
    }


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def flag_candidate_rows(
    rows: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a ``suspect`` flag that is true for every row whose key is in ``keys_df``, plus some false positives.

    A fixed-size, single-hash Bloom filter is broadcast to avoid shuffling ``rows``. The false positive
    rate grows with the number of keys, so callers must still apply an exact check.
    """
    bit_index = pmod(xxhash64(*key_cols), lit(64 * SIEVE_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = checkpoint(
        keys_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bit_mask).alias("sieve_bits")
        )
    )
    return (
        rows.join(broadcast(bitmap), word_index == col("sieve_word"), "left")
        .withColumn("suspect", coalesce("sieve_bits", lit(0)).bitwiseAND(bit_mask) != 0)
        .drop("sieve_word", "sieve_bits")
    )


def split_by_keys(texts: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into join candidates, whose row key may be in ``keys_df``, and definite non-matches."""
    flagged = flag_candidate_rows(texts, keys_df, ROW_KEY)
    return flagged.filter("suspect").drop("suspect"), flagged.filter(
        "NOT suspect"
    ).drop("suspect")


def drop_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose row key is in ``keys_df``, preserving all columns."""
    return _filter_by_row_key(docs, checkpoint(keys_df.select(*ROW_KEY)), "left_anti")


def select_representatives(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Drop rows that ``dedup_results`` marks as not ``kept``, and deduplicate the kept rows by row key."""
    kept_counts = dedup_results.groupBy(*ROW_KEY).agg(count_if("kept").alias("copies"))
    affected_keys = checkpoint(kept_counts.filter("copies != 1"))
    unique_docs = _filter_by_row_key(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("copies > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _nest_with_row_key(_filter_by_row_key(docs, duplicate_keys, "left_semi"))
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _nest_with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in row_key().items()),
    )


def _filter_by_row_key(
    docs: DataFrame, checkpointed_keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join on the row key. Small key sets are broadcast. Larger ones use a Bloom filter to
    shuffle only candidate rows, unless the filter would be too saturated to justify the second scan.
    """
    rows = _nest_with_row_key(docs)
    keys_df = checkpointed_keys.select(*ROW_KEY)
    num_keys = keys_df.count()
    if num_keys <= BROADCAST_KEYS:
        return rows.join(broadcast(keys_df), ROW_KEY, how).select("row.*")
    if num_keys > _KEYS_PER_BITMAP_WORD * SIEVE_WORDS:
        return rows.join(keys_df, ROW_KEY, how).select("row.*")
    candidates, unmatched = split_by_keys(rows, keys_df)
    joined = candidates.join(keys_df, ROW_KEY, how)
    return (joined.unionByName(unmatched) if how == "left_anti" else joined).select(
        "row.*"
    )
