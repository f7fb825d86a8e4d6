import json
import os
import struct
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from winnowfit.errors import InvalidInput
from winnowfit.llm import bpe
from winnowfit.llm.tokenizer import Codec, read_definition
from winnowfit.sources.frames import create_small_dataframe

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_CHARS = [
    *" \n\t'.,7aeslT\u00a0\u2003\u3000\u0085\u0301\u1100\u1161İΣ漢🙂\x00\x1c"
]
EDGE_CASE_CHARS += ["  ", " the", "'ll", "<|endoftext|>", "~", " ~"]
PASSAGE = generate_text("passage", 600)
ROWS = [
    (1, f"{generate_text(1, 70)} {PASSAGE}"),
    (2, f"{generate_text(2, 31)}\n{PASSAGE} {generate_text(3, 40)}"),
    (3, generate_text(4, 500)),
    (4, "It's <|startoftext|>e\u0301 <|ENDOFTEXT|> we'll  go\n\n 2025<|endoftext|>"),
    (5, "漢字かな" * 2000),
    *edge_case_rows(),
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def codec(name):
    return Codec(read_definition(tokenizer_path(name)))


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        struct.pack(f"<{len(ids)}I", *ids),
        library(name).decode(ids, skip_special_tokens=False),
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, database=None, max_examples=400)
@given(
    pieces=st.lists(st.sampled_from(EDGE_CASE_CHARS), min_size=20, max_size=80),
    chunk_bytes=st.sampled_from([2, 3, 16]),
)
def test_chunked_encoding_matches_full_text_encoding(name, pieces, chunk_bytes):
    text = "".join(pieces)
    encoded = bpe.encode_chunked(codec(name), [text.encode()] * 2, chunk_bytes, {})
    assert list(encoded) == [(reference_round_trip(name, text)[1], 0)] * 2


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize("middle", ["", " ~", " a~ ~b ~~ c~d", " line\n  \t x"])
def test_batch_encoding_of_uncached_words_matches_reference(name, middle):
    uncached_codec = Codec(read_definition(tokenizer_path(name)))
    texts = [f"{generate_text(6, 200)}{middle} {generate_text(7, 200)}"]
    for batch in texts, [" " + word for word in texts[0].split(" ")]:
        assert uncached_codec.encode_all([text.encode() for text in batch]) == [
            reference_round_trip(name, text)[1] for text in batch
        ]


def test_chunk_boundaries_are_independent_of_passage_offset():
    chunks, shifted_chunks = (
        bpe.split_into_chunks(text.encode(), 64)
        for text in (PASSAGE, generate_text(5, 12_000) + " " + PASSAGE)
    )
    assert len(chunks) > 30 and chunks[2:] == shifted_chunks[-len(chunks) + 2 :]


def test_token_ids_and_decoded_texts_match_reference(spark):
    actual = bpe.encode(
        make_documents_df(spark, ROWS), chunk_bytes=64, round_trip=True
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_tokens, bytes(row.ids), row.decoded) for row in actual
    ) == to_multiset(
        (doc_id, *reference_round_trip(WORDS, text)) for doc_id, text in ROWS
    )
    reused_bytes = {row.doc_id: row.reused_bytes for row in actual}
    assert (
        min(reused_bytes[1], reused_bytes[2]) > 0.9 * len(PASSAGE.encode())
        and reused_bytes[3] < 100
    )


def test_byte_level_round_trip_is_lossless(spark):
    encoded_df = bpe.encode(make_documents_df(spark, ROWS), tokenizer_path(BYTES))
    assert to_multiset(bpe.decode(encoded_df, tokenizer_path(BYTES))) == to_multiset(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_decode_ignores_null_and_unknown_token_ids(spark):
    encoded_df = create_small_dataframe(
        spark,
        [(1, None), (2, struct.pack("<3I", 320, 2**31, 49407))],
        "doc_id long, ids binary",
    )
    expected_text = library(WORDS).decode([320, 49407], skip_special_tokens=False)
    assert to_multiset(bpe.decode(encoded_df)) == to_multiset(
        [(1, ""), (2, expected_text)]
    )


def test_rejects_tokenizer_with_tokens_spanning_words(tmp_path):
    definition = json.loads(read_definition(tokenizer_path(WORDS)))
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    (tmp_path / "spanning.json").write_text(json.dumps(definition))
    with pytest.raises(InvalidInput):
        read_definition(str(tmp_path / "spanning.json"))


def test_empty_table(spark):
    assert bpe.encode(make_documents_df(spark, []), round_trip=True).collect() == []
