"""Substring deduplication using fixed-size blocks as anchors.

If texts are split into blocks of ``(w + 1) // 2`` words, every window of ``w`` words contains a full
block. A window can only be duplicated if its block is, so only the blocks need to be indexed.

1. Non-overlapping blocks are stored in a bucketed hash index, which is probed with every rolling window
   of block length. Probes carry no position and are compressed to about three bytes each for the shuffle.
2. Each block that matches another position is expanded to all windows of ``w`` words containing it. These
   candidate windows are compared by 128-bit digest in one aggregation, avoiding pairwise comparison.
3. Duplicate windows are merged into maximal spans, which are removed.

Even a passage in a third of all documents causes no task skew: blocks matched within their own batch
skip the lookup, and candidate windows are pre-aggregated before the shuffle and never joined back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, octet_length
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from winnowfit.errors import InvalidInput
from winnowfit.llm.batches import map_texts, rolling_hashes, utf8_texts
from winnowfit.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    split_by_keys,
    select_texts,
)
from winnowfit.llm.groups import shuffle_partitions
from winnowfit.session import checkpoint
from winnowfit.sources.frames import repartition_if_small

WINDOW_WORDS = 35

# Maximum text size per index bucket, equivalent to about 50 MB of entries for prose.
_BUCKET_TEXT_BYTES = 2**28
# Larger batches have more probes per bucket, which improves compression.
_BUCKETING_BATCH_BYTES = 2**22
_ENTRY_DTYPE = np.dtype(
    [
        ("key_id", "<i8"),
        ("key_hash", "<i8"),
        ("block", "<i4"),
        ("hit", "?"),
        ("code", "<u4"),
    ]
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, n_words, n_removed, spans, text`` for every row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it belongs
    to a sequence of ``window`` words that also occurs elsewhere, including in the same text or a duplicate
    row; all occurrences are removed. ``spans`` holds the starting word index and length of each removed
    span, and ``text`` holds the remainder with its original whitespace. Null texts become empty; texts
    shorter than a window are unchanged.
    """
    if window < 1:
        raise InvalidInput("a window needs at least one word")
    texts = repartition_if_small(select_texts(docs)).withColumns(row_key())
    anchors = checkpoint(_find_anchors(texts, _block_words(window)))
    candidates, unanchored = split_by_keys(texts, anchors)
    anchored = candidates.join(anchors, ROW_KEY, "left")

    window_hashes = map_texts(
        anchored,
        partial(_hash_candidate_windows, window),
        f"{ROW_KEY_SCHEMA}, start int, high long, low long",
    )
    unique_windows = (
        window_hashes.groupBy("high", "low")
        .agg(
            count("*").alias("occurrences"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, "start")),
        )
        .filter("occurrences = 1")
        .groupBy(*ROW_KEY)
        .agg(collect_list("start").alias("unmatched"))
    )
    annotated = anchored.join(unique_windows, ROW_KEY, "left").unionByName(
        unanchored, allowMissingColumns=True
    )
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start long, length long>>, text string"
    return map_texts(annotated, partial(_remove_spans, window), schema)


def _block_words(window: int) -> int:
    return (window + 1) // 2


def _find_anchors(texts: DataFrame, block_words: int) -> DataFrame:
    """Return the ``blocks`` per row key that also occur elsewhere. Hash collisions add a few false positives."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(texts), math.ceil(text_bytes / _BUCKET_TEXT_BYTES))
    # A batch's output depends on which texts it contains, so sort to keep batches deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*ROW_KEY)
    bucket_batch = partial(_bucket_entries_and_probes, block_words, buckets)
    return (
        map_texts(
            sorted_texts,
            bucket_batch,
            "bucket int, probing boolean, payload binary",
            _BUCKETING_BATCH_BYTES,
        )
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions("bucket", "probing")
        .mapInArrow(_probe_buckets, f"{ROW_KEY_SCHEMA}, block int")
        .groupBy(*ROW_KEY)
        .agg(collect_set("block").alias("blocks"))
    )


def _bucket_entries_and_probes(
    block_words: int, buckets: int, batch: pa.RecordBatch
) -> dict:
    """Group a batch's index entries and distinct probes by bucket. A code is a bucket id plus 32 hash bits."""
    word_hashes = (
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in utf8_texts(batch)
    )
    codes = [
        (rolling_hashes(hashes, block_words) >> 8) % (buckets << 32)
        for hashes in word_hashes
    ]
    probes, counts = np.unique(np.concatenate(codes), return_counts=True)

    blocks = [doc_codes[::block_words] for doc_codes in codes]
    block_codes = np.concatenate(blocks)
    sizes = list(map(len, blocks))
    entries = np.empty(len(block_codes), _ENTRY_DTYPE)
    for name in ROW_KEY:
        entries[name] = batch[name].to_numpy().repeat(sizes)
    entries["block"] = np.concatenate([np.arange(size) for size in sizes])
    entries["code"], entries["hit"] = (
        block_codes,
        counts[np.searchsorted(probes, block_codes)] > 1,
    )
    bucket_ids = np.where(
        entries["hit"],
        entries["key_hash"] % buckets,
        (block_codes >> 32).astype(np.int64),
    )
    order = np.argsort(bucket_ids, kind="stable")

    rows = [
        (bucket, False, part.tobytes())
        for bucket, part in _group_by_bucket(bucket_ids[order], entries[order])
    ]
    rows += [
        (bucket, True, _compress_codes(part))
        for bucket, part in _group_by_bucket(probes >> 32, probes.astype("<u4"))
    ]
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate(("bucket", "probing", "payload"))
    }


def _group_by_bucket(
    sorted_buckets: np.ndarray, values: np.ndarray
) -> Iterable[tuple[int, np.ndarray]]:
    starts = np.flatnonzero(np.diff(sorted_buckets.astype(np.int64), prepend=-1))
    return zip(sorted_buckets[starts].tolist(), np.split(values, starts[1:]))


def _compress_codes(sorted_codes: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted codes. Deltas are small, so their high bytes compress well."""
    deltas = np.diff(sorted_codes, prepend=np.uint32(0))
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_codes(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    return byte_planes.T.copy().view("<u4").cumsum(dtype=np.uint32)


def _probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream probes against one in-memory bucket at a time. Every block gets one match from its own batch."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        entries = None
        for is_probe, parts in groupby(bucket_rows, itemgetter(1)):
            payloads = map(itemgetter(2), parts)
            if not is_probe:
                entries = np.frombuffer(b"".join(payloads), _ENTRY_DTYPE)
                codes, code_indices = np.unique(entries["code"], return_inverse=True)
                match_counts = np.zeros(len(codes), np.int64)
            elif entries is not None:
                for probes in map(_decompress_codes, payloads):
                    positions = np.searchsorted(codes, probes) % len(codes)
                    match_counts[positions[codes[positions] == probes]] += 1
        if entries is not None:
            hits = entries[entries["hit"] | (match_counts[code_indices] > 1)]
            yield pa.record_batch(
                {name: hits[name].copy() for name in (*ROW_KEY, "block")}
            )


def _windows_around(blocks: list[int], n_words: int, window: int) -> np.ndarray:
    """Return the start indices of all windows that contain one of the blocks."""
    block_words = _block_words(window)
    starts = np.unique(
        np.subtract.outer(
            np.array(blocks) * block_words, np.arange(window - block_words + 1)
        )
    )
    return starts[(starts >= 0) & (starts <= n_words - window)]


def _hash_candidate_windows(window: int, batch: pa.RecordBatch) -> dict:
    batch = batch.filter(batch["blocks"].is_valid())
    starts, digests = [], bytearray()
    for text, blocks in zip(utf8_texts(batch), batch["blocks"].to_pylist()):
        words = text.split()
        joined, offsets = b" ".join(words), np.cumsum(
            [0, *map(len, words)]
        ) + np.arange(len(words) + 1)
        window_starts = _windows_around(blocks, len(words), window)
        bounds = zip(
            offsets[window_starts].tolist(),
            (offsets[window_starts + window] - 1).tolist(),
        )
        digests += b"".join(
            [xxh3_128_digest(joined[start:end]) for start, end in bounds]
        )
        starts.append(window_starts)
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
    keys = {
        name: batch[name].to_numpy().repeat(list(map(len, starts))) for name in ROW_KEY
    }
    return keys | {
        "start": np.concatenate(starts) if starts else [],
        "high": high,
        "low": low,
    }


def _remove_spans(window: int, batch: pa.RecordBatch) -> dict:
    rows = []
    for text, blocks, unmatched in zip(
        utf8_texts(batch), batch["blocks"].to_pylist(), batch["unmatched"].to_pylist()
    ):
        is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
        offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
        n_words, spans = len(offsets) - 1, np.empty((0, 2), int)
        if blocks:
            duplicates = np.setdiff1d(
                _windows_around(blocks, n_words, window),
                unmatched or [],
                assume_unique=True,
            )
            spans = _merge_windows(duplicates, window)
            retained_bounds = [0, *offsets[spans.ravel()].tolist(), len(text)]
            text = b"".join(
                text[start:end]
                for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
            )
        removed = [(start, end - start) for start, end in spans.tolist()]
        rows.append(
            (
                n_words,
                sum(length for _, length in removed),
                removed,
                text.decode(errors="replace"),
            )
        )
    return dict(zip(("n_words", "n_removed", "spans", "text"), zip(*rows)))


def _merge_windows(starts: np.ndarray, window: int) -> np.ndarray:
    """Merge overlapping or adjacent windows into half-open word ranges. ``starts`` must be sorted ascending."""
    gaps = np.flatnonzero(np.diff(starts) > window)
    first_starts = np.append(starts[:1], starts[gaps + 1])
    last_starts = np.append(starts[gaps], starts[-1:])
    return np.column_stack([first_starts, last_starts + window])
