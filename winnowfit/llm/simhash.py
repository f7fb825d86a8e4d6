"""Near-duplicate document detection using SimHash (Charikar, 2002) and a Gray-order index."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from winnowfit.errors import InvalidInput
from winnowfit.llm.batches import map_texts, utf8_texts
from winnowfit.llm.components import connected_components
from winnowfit.llm.documents import (
    ROW_KEY_SCHEMA,
    select_representatives,
    row_key,
    select_texts,
)
from winnowfit.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from winnowfit.llm.groups import salted_left_join, with_group_aggregates
from winnowfit.session import checkpoint
from winnowfit.sources.frames import repartition_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group near duplicates and return ``doc_id, fingerprint, component_id, kept`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id``
    is the smallest id in the connected component, and the row with that id is marked ``kept``. Null, empty
    and blank texts all have fingerprint zero. ``component_id`` is null only if every id in the group is null.
    ``page_size`` limits the work per task and does not affect the result.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, page_size)
    return groups.select("doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    return select_representatives(
        docs, _assign_groups(docs, shingle_words, max_distance, PAGE_SIZE)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    if shingle_words < 1 or page_size < 1 or not 0 <= max_distance < 64:
        raise InvalidInput(
            "shingles and pages cannot be empty, and the distance lies between 0 and 63"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in utf8_texts(batch)
            ]
        }

    texts = repartition_if_small(select_texts(docs)).withColumns(row_key())
    rows = checkpoint(
        map_texts(
            texts,
            compute_fingerprints,
            f"doc_id long, {ROW_KEY_SCHEMA}, fingerprint long",
        )
    )
    components = connected_components(
        find_near_duplicate_edges(rows, max_distance, page_size)
    ).toDF("fingerprint", "component")
    members = salted_left_join(rows, components, "fingerprint", "key_hash")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    labelled = with_group_aggregates(
        members, ["component"], "key_hash", component_id=(F.min, col("doc_id"))
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
