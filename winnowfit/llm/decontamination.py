"""Detect benchmark contamination in training documents using suffix arrays.

The corpus is read in shards of whole documents. A word-level suffix array is built for each shard and
binary-searched for the longest match of every suffix of every benchmark item. To avoid shuffling
documents, the benchmark is broadcast, one size-bounded block per pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from winnowfit.errors import InvalidInput
from winnowfit.llm.batches import filter_texts, map_texts, utf8_texts
from winnowfit.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    select_texts,
    text_or_empty,
    drop_rows_by_key,
)
from winnowfit.llm.groups import with_running_totals
from winnowfit.llm.suffix_array import SuffixArray
from winnowfit.session import checkpoint
from winnowfit.sources.frames import repartition_if_small

WINDOW_WORDS = 10
BLOCK_BYTES = 2**23

# Words consist of ASCII letters, digits and all non-ASCII characters. This table lowercases ASCII
# letters and maps every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MATCHES_SCHEMA = "array<struct<start long, length long, item_id string>>"


@dataclass(frozen=True)
class _WordSequence:
    """Texts concatenated into one sequence of word ids. Each text ends with a unique sentinel so that
    matches cannot span texts; ``ends`` holds the sentinel positions."""

    vocabulary: pa.Array
    tokens: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> _WordSequence:
        words = [text.translate(_NORMALIZATION_TABLE).split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64)
        text_indices = np.arange(len(words))
        encoded = pa.array(
            list(chain.from_iterable(words)), pa.large_binary()
        ).dictionary_encode()
        tokens = np.insert(
            encoded.indices.to_numpy(),
            counts.cumsum(),
            len(encoded.dictionary) + text_indices,
        )
        return cls(encoded.dictionary, tokens, counts.cumsum() + text_indices, counts)

    def numbered_as(self, other: _WordSequence) -> np.ndarray:
        """Map the tokens to the vocabulary of ``other``. Sentinels and out-of-vocabulary words become -1."""
        id_mapping = (
            pc.index_in(self.vocabulary, other.vocabulary).fill_null(-1).to_numpy()
        )
        return np.append(id_mapping, np.full(len(self.ends), -1))[self.tokens]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each row against ``item_id, text`` items and return ``doc_id, n_words, n_hit, item_ids, matches``.

    ``matches`` lists each item's maximal verbatim matches with their word offset and length. A match
    must span at least ``window`` words, or the whole item if it is shorter. ASCII case and
    punctuation are ignored. ``n_hit`` counts the words covered by any match.

    Documents and items that are null or have no words never match. Duplicate items count once, and a
    null item id becomes the empty string. ``block_bytes`` limits broadcast size without affecting the result.
    """
    _validate_sizes(window, block_bytes)
    item_ids = array_sort(array_distinct("matches.item_id")).alias("item_ids")
    results = _find_matches(docs, _split_benchmark(benchmark, block_bytes), window)
    return results.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        item_ids,
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns. An empty benchmark removes nothing.

    The last benchmark block is applied as a map-side filter, so a single block needs no join.
    """
    _validate_sizes(window, block_bytes)
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if earlier_blocks:
        docs = drop_rows_by_key(
            docs,
            _find_matches(docs, earlier_blocks, window).filter(size("matches") > 0),
        )
    block_bc = _broadcast_block(last_block)

    def is_clean(batch: pa.RecordBatch) -> np.ndarray:
        (_, items), shard, clean_mask = (
            block_bc.value,
            _WordSequence.of(utf8_texts(batch)),
            np.ones(len(batch), bool),
        )
        for _, positions, _ in _longest_matches(shard, items, window):
            clean_mask[np.searchsorted(shard.ends, positions)] = False
        return clean_mask

    return filter_texts(docs, is_clean)


def _validate_sizes(window: int, block_bytes: int) -> None:
    if window < 1 or block_bytes < 1:
        raise InvalidInput("a window needs at least one word, and a block one byte")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start offset."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), word_count.alias("words"))

    return aggregate(matches, expr("named_struct('end', 0L, 'words', 0L)"), add_match)[
        "words"
    ]


def _find_matches(
    docs: DataFrame, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    texts = repartition_if_small(select_texts(docs)).withColumns(row_key())
    first_block, *remaining_blocks = blocks
    results = _search_block(texts, first_block, window)
    for block in remaining_blocks:
        block_matches = _search_block(texts, block, window).filter(size("matches") > 0)
        block_matches = block_matches.select(
            *ROW_KEY, col("matches").alias("more")
        ).dropDuplicates(ROW_KEY)
        merged = coalesce(array_union("matches", "more"), "matches")
        results = checkpoint(
            results.join(block_matches, ROW_KEY, "left")
            .withColumn("matches", merged)
            .drop("more")
        )
    return results.withColumn("matches", sort_array(array_distinct("matches")))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks of about ``block_bytes``, exceeding that by less than one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    items_with_offsets = checkpoint(
        with_running_totals(items, ["item_id", "text"], end=item_bytes)
    )
    block_index = floor((col("end") - 1) / block_bytes)
    return [
        items_with_offsets.filter(block_index == i).drop("end")
        for i in range(math.ceil(total_bytes / block_bytes))
    ]


def _broadcast_block(block: DataFrame) -> Broadcast:
    """Broadcast a block's item ids and word sequence."""
    table = block.toArrow()
    return block.sparkSession.sparkContext.broadcast(
        (table["item_id"].to_pylist(), _WordSequence.of(utf8_texts(table)))
    )


def _search_block(texts: DataFrame, block: DataFrame, window: int) -> DataFrame:
    block_bc = _broadcast_block(block)

    def search_shard(batch: pa.RecordBatch) -> dict:
        item_ids, items = block_bc.value
        shard = _WordSequence.of(utf8_texts(batch))
        matches = [[] for _ in range(len(batch))]
        for item, positions, lengths in _longest_matches(shard, items, window):
            rows = np.searchsorted(shard.ends, positions)
            starts = positions - (shard.ends - shard.counts)[rows]
            for row, start, length in zip(
                rows.tolist(), starts.tolist(), lengths.tolist()
            ):
                matches[row].append((start, length, item_ids[item]))
        return {"n_words": shard.counts, "matches": matches}

    return map_texts(
        texts,
        search_shard,
        f"doc_id long, {ROW_KEY_SCHEMA}, n_words long, matches {_MATCHES_SCHEMA}",
    )


def _longest_matches(
    shard: _WordSequence, items: _WordSequence, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(item index, positions, lengths)`` per matched item, omitting matches contained in a longer one."""
    suffix_array = SuffixArray(shard.tokens)
    item_indices = np.arange(len(items.ends)).repeat(items.counts + 1)
    min_lengths = np.minimum(items.counts, window)
    ranges_by_item = defaultdict(list)
    for length, start, low, high in suffix_array.narrow(items.numbered_as(shard)):
        valid_ranges = np.column_stack([item_indices[start], low, high])[
            min_lengths[item_indices[start]] <= length
        ]
        for item, *bounds in np.unique(valid_ranges, axis=0).tolist():
            ranges_by_item[item].append(bounds)

    for item, bounds in ranges_by_item.items():
        ranks, coverage = _range_coverage(np.array(bounds))
        sort_order = np.argsort(suffix_array.order[ranks])
        positions = suffix_array.order[ranks][sort_order]
        lengths = min_lengths[item] - 1 + coverage[sort_order]
        is_maximal = np.diff(positions + lengths, prepend=0) > 0
        yield item, positions[is_maximal], lengths[is_maximal]


def _range_coverage(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices covered by the half-open ranges and the number of ranges covering each."""
    sort_order = np.argsort(bounds.ravel())
    endpoints = bounds.ravel()[sort_order]
    coverage = np.tile([1, -1], len(bounds))[sort_order].cumsum()[:-1]
    widths = np.diff(endpoints) * (coverage > 0)
    indices = np.arange(widths.sum()) + (
        endpoints[:-1] - widths.cumsum() + widths
    ).repeat(widths)
    return indices, coverage.repeat(widths)
