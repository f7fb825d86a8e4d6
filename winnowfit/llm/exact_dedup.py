"""Exact deduplication by progressive refinement, using only DataFrame functions.

Rows are grouped by text length, then by prefix hash within each shared length. Only rows that
match on both are lowercased and hashed in full. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from winnowfit.llm.documents import (
    lower_ascii,
    select_representatives,
    row_key,
    flag_candidate_rows,
    select_texts,
    text_or_empty,
)
from winnowfit.llm.groups import with_group_aggregates
from winnowfit.session import checkpoint

PREFIX_CHARS = 64


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalized text, used as the deduplication key."""
    return sha2(lower_ascii(text_or_empty()), 256)


def duplicate_groups(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for each row, plus the extra columns in ``carry``.

    Texts are duplicates if they are identical after ASCII lowercasing; null equals empty. The row with
    the largest id is kept, and a null id is kept only if all ids in its group are null. Identical rows all
    count and get the same result. ``carry`` may refer to ``doc_id`` and ``text``. ``prefix_chars``
    affects how many texts are hashed in full, but not the result.
    """
    carry = dict(carry or {})
    prefix_hash = xxhash64(lower_ascii(substring("text", 1, prefix_chars)))
    texts = select_texts(docs).withColumns(
        {"length": octet_length("text"), "prefix_hash": prefix_hash}
    )

    blocking_keys = checkpoint(texts.select("length", "prefix_hash"))
    length_candidates = flag_candidate_rows(
        blocking_keys, _find_duplicate_keys(blocking_keys, "length"), ["length"]
    ).filter("suspect")
    flagged = flag_candidate_rows(
        texts,
        _find_duplicate_keys(length_candidates, "length", "prefix_hash"),
        ["length", "prefix_hash"],
    )
    digest = when(col("suspect"), unhex(text_digest()))
    digests = checkpoint(
        flagged.withColumns(carry | {"digest": digest}).select(
            "doc_id", "digest", *carry
        )
    )

    unique_docs = digests.filter("digest IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates = digests.filter("digest IS NOT NULL")
    aggregations = {"keep_id": (F.max, col("doc_id")), "group_size": (F.sum, lit(1))}
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return (
        with_group_aggregates(candidates, ["digest"], "doc_id", **aggregations)
        .unionByName(unique_docs)
        .select("doc_id", "keep_id", "group_size", is_kept, *carry)
    )


def drop_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id and preserving all columns."""
    return select_representatives(
        docs, duplicate_groups(docs, prefix_chars, row_key()).filter("group_size > 1")
    )


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1")
