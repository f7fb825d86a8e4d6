"""BPE encoding and decoding. Encoding reuses content-defined chunks across the corpus.

1. A rolling hash splits each text into chunks. Boundaries depend only on nearby bytes, so duplicate
   texts and shared passages produce the same chunks regardless of their offset.
2. Spark counts the chunk hashes. A chunk found in multiple documents is encoded once, from the
   document with the smallest row key, and its token ids are joined to the others.
3. The remaining chunks are encoded per document. Boundaries can fall inside words, so each one is
   re-encoded in a window that expands until it matches the token ids on both sides.

The ids are identical to those from encoding each text whole. Only documents with shared chunks are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from winnowfit.errors import InvalidInput
from winnowfit.llm.batches import (
    get_or_create_cached,
    map_texts,
    rolling_hashes,
    utf8_texts,
)
from winnowfit.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    flag_candidate_rows,
    split_by_keys,
    select_texts,
)
from winnowfit.llm.groups import salted_left_join
from winnowfit.llm.tokenizer import WORD_START, Codec, read_definition
from winnowfit.session import checkpoint
from winnowfit.sources.frames import repartition_if_small

CHUNK_BYTES = 512

# Token ids and decoded text use several times the memory of the input, so batches are smaller than the default.
_BATCH_BYTES = 2**20
_HASHED_BYTES = 16
_SCAN_BLOCK_SIZE = 2**16
# Token ids of frequent chunks are replicated to avoid join skew, with about this many documents per copy.
_USES_PER_COPY = 256


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, ids, reused_bytes``, plus ``decoded`` if ``round_trip`` is set.

    ``ids`` are packed as little-endian unsigned 32-bit integers, ready to be appended to a training
    file. No special tokens are added and nothing is truncated or padded. Null and empty texts have no
    ids. ``reused_bytes`` counts the bytes in shared chunks. ``chunk_bytes`` is the mean chunk size and
    has no effect on the ids.
    """
    if chunk_bytes < 2:
        raise InvalidInput("a chunk needs at least two bytes")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer_path)
    )
    texts = repartition_if_small(select_texts(docs)).withColumns(row_key())

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = _get_codec(tokenizer_bc)
        entries = batch["shared"].flatten()
        ids_by_digest = dict(
            zip(
                entries.field("digest").to_pylist(),
                map(codec.widened, entries.field("ids").to_pylist()),
            )
        )
        ids, reused_bytes = zip(
            *encode_chunked(codec, utf8_texts(batch), chunk_bytes, ids_by_digest)
        )
        columns = {
            "n_tokens": [len(packed) // 4 for packed in ids],
            "ids": ids,
            "reused_bytes": reused_bytes,
        }
        return columns | ({"decoded": codec.decode(ids)} if round_trip else {})

    shared_chunks, chunk_refs = _find_shared_chunks(texts, chunk_bytes)
    encoded_refs = chunk_refs.join(
        _encode_shared_chunks(texts, shared_chunks, tokenizer_bc, chunk_bytes),
        ["chunk", "copy"],
    )
    chunks_by_row = encoded_refs.groupBy(*ROW_KEY).agg(
        collect_set(struct("digest", "ids")).alias("shared")
    )
    candidates, unmatched = split_by_keys(texts, chunk_refs)
    enriched = candidates.join(chunks_by_row, ROW_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    schema = "doc_id long, n_tokens long, ids binary, reused_bytes long" + (
        ", decoded string" if round_trip else ""
    )
    return map_texts(enriched, encode_batch, schema, _BATCH_BYTES)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``. Null ids produce empty text; unknown ids are skipped."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"text": _get_codec(tokenizer_bc).decode(batch["text"].to_pylist())}

    packed = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("text")
    )
    return map_texts(packed, decode_batch, "doc_id long, text string")


def _get_codec(tokenizer_bc: Broadcast) -> Codec:
    return get_or_create_cached(lambda: Codec(tokenizer_bc.value))


def split_into_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split text where the rolling hash is below a threshold, on UTF-8 boundaries and at most once per word."""
    data = np.frombuffer(text, np.uint8)
    boundaries = [0]
    min_boundary = 0
    for start in range(0, len(text), _SCAN_BLOCK_SIZE):
        hashes = rolling_hashes(
            data[:-1][start : start + _SCAN_BLOCK_SIZE + _HASHED_BYTES - 1],
            _HASHED_BYTES,
        )
        for boundary in (
            np.flatnonzero(hashes < 2**64 // chunk_bytes) + start + _HASHED_BYTES
        ).tolist():
            if boundary >= min_boundary and not 0x80 <= text[boundary] < 0xC0:
                boundaries.append(boundary)
                min_boundary = _word_end(text, boundary, len(text)) + 2
    return [text[start:stop] for start, stop in pairwise([*boundaries, len(text)])]


def encode_chunked(
    codec: Codec,
    texts: Sequence[bytes],
    chunk_bytes: int,
    ids_by_digest: Mapping[bytes, bytes],
) -> Iterator[tuple[bytes, int]]:
    """Yield each text's token ids and the total byte size of its chunks found in ``ids_by_digest``."""
    chunked = [
        [
            (chunk, ids_by_digest.get(xxh3_128_digest(chunk)))
            for chunk in split_into_chunks(text, chunk_bytes)
        ]
        for text in texts
    ]
    new_ids = iter(
        codec.encode_all(
            [
                chunk
                for chunks in chunked
                for chunk, cached_ids in chunks
                if cached_ids is None
            ]
        )
    )
    for text, chunks in zip(texts, chunked):
        ids, offset = bytearray(), 0
        for chunk, cached_ids in chunks:
            _merge_chunk_ids(
                codec,
                ids,
                next(new_ids) if cached_ids is None else cached_ids,
                text,
                offset,
                offset + len(chunk),
            )
            offset += len(chunk)
        yield bytes(ids), sum(
            len(chunk) for chunk, cached_ids in chunks if cached_ids is not None
        )


def _merge_chunk_ids(
    codec: Codec, ids: bytearray, next_ids: bytes, text: bytes, boundary: int, end: int
) -> None:
    """Append the token ids of ``text[boundary:end]`` to ``ids`` in place, re-encoding across the boundary.

    The window expands by a word on each side until its halves, encoded separately, match the ids
    adjacent to the boundary. Those ids are then replaced with the encoding of the whole window.
    """
    start = stop = boundary
    while True:
        start = _word_start(text, start)
        stop = _word_end(text, stop, end)
        left = codec.encode(text[start:boundary])
        right = codec.encode(text[boundary:stop])
        if ids.endswith(left) and next_ids.startswith(right):
            ids[len(ids) - len(left) :] = (
                codec.encode(text[start:stop]) + next_ids[len(right) :]
            )
            return
        if (start, stop) == (0, end):
            ids[:] = codec.encode(text[:end])
            return


def _word_start(text: bytes, before: int) -> int:
    space_pos = text.rfind(b" ", 0, before)
    while space_pos > 0 and not WORD_START.match(text, space_pos):
        space_pos = text.rfind(b" ", 0, space_pos)
    return max(space_pos, 0)


def _word_end(text: bytes, after: int, limit: int) -> int:
    match = WORD_START.search(text, after + 1, limit)
    return match.start() if match else limit


def _short_hash(chunk: bytes) -> int:
    """Return a chunk's join key. Ids are looked up by full digest, so a collision only causes a cache miss."""
    return xxh3_64_intdigest(chunk) >> 1


def _find_shared_chunks(
    texts: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks found in multiple rows (with the owner's row key and number of ``copies``)
    and the row-to-chunk references (with the ``copy`` each one joins to)."""

    def hash_chunks(batch: pa.RecordBatch) -> dict:
        return {
            "chunks": [
                list(set(map(_short_hash, split_into_chunks(text, chunk_bytes))))
                for text in utf8_texts(batch)
            ]
        }

    chunk_hashes = checkpoint(
        map_texts(texts, hash_chunks, f"{ROW_KEY_SCHEMA}, chunks array<long>")
    )
    row_chunks = chunk_hashes.select(*ROW_KEY, explode("chunks").alias("chunk"))
    chunk_counts = row_chunks.groupBy("chunk").agg(
        count("*").alias("holders"), F.min(struct(*ROW_KEY)).alias("owner")
    )
    num_copies = ceil(col("holders") / _USES_PER_COPY).alias("copies")
    shared_chunks = checkpoint(
        chunk_counts.filter("holders > 1").select("chunk", "owner.*", num_copies)
    )

    candidates = flag_candidate_rows(row_chunks, shared_chunks, ["chunk"]).filter(
        "suspect"
    )
    chunk_refs = salted_left_join(
        candidates, shared_chunks.select("chunk", "copies"), "chunk", "key_hash"
    ).dropna(subset="copies")
    return shared_chunks, checkpoint(
        chunk_refs.select(*ROW_KEY, "chunk", pmod("key_hash", "copies").alias("copy"))
    )


def _encode_shared_chunks(
    texts: DataFrame,
    shared_chunks: DataFrame,
    tokenizer_bc: Broadcast,
    chunk_bytes: int,
) -> DataFrame:
    """Encode each shared chunk from its owner row and return ``chunk, copy, digest, ids`` for every copy."""

    def encode_owned_chunks(batch: pa.RecordBatch) -> dict:
        codec = _get_codec(tokenizer_bc)
        owned = batch["owned"].flatten()
        chunks = []
        for text, entries in zip(utf8_texts(batch), batch["owned"].to_pylist()):
            chunks_by_hash = {
                _short_hash(chunk): chunk
                for chunk in split_into_chunks(text, chunk_bytes)
            }
            chunks += [chunks_by_hash[entry["chunk"]] for entry in entries]
        digests = map(xxh3_128_digest, chunks)
        ids = map(codec.narrowed, codec.encode_all(chunks))
        return {name: owned.field(name) for name in ("chunk", "copies")} | {
            "digest": list(digests),
            "ids": list(ids),
        }

    chunks_by_owner = shared_chunks.groupBy(*ROW_KEY).agg(
        collect_list(struct("chunk", "copies")).alias("owned")
    )
    owner_texts = (
        split_by_keys(texts, shared_chunks)[0]
        .join(chunks_by_owner, ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    encoded = map_texts(
        owner_texts,
        encode_owned_chunks,
        "chunk long, copies long, digest binary, ids binary",
    )
    return encoded.withColumn(
        "copy", explode(sequence(lit(0).cast("long"), col("copies") - 1))
    ).drop("copies")
