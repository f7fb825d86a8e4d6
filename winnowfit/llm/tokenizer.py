"""Tokenization with a pretrained BPE vocabulary, caching token ids per word for fast batch encoding."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from winnowfit.errors import InvalidInput, SizeLimitError

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_DEFINITION_BYTES = 2**26

# Possible UTF-8 leading bytes of whitespace and control characters, plus 0xFF, which never occurs in UTF-8.
_BLANK = rb"\x00-\x20\xc2\xe1-\xe3\xff"
# A word starts at a space followed by non-whitespace. Tokens never cross this boundary.
WORD_START = re.compile(rb" (?=[^%b])" % _BLANK)

_IS_VISIBLE, _IS_GRAPHIC, _IS_LETTER = (
    bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))
    for pattern in (rb"[^%b]" % _BLANK, rb"[!-~]", rb"[A-Za-z]")
)
_TEXT_END = b"\xff"
_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_BYTES = 32
_WORDS_PER_CALL = 128
# Single-token word inserted between the words of a batched call so that the ids can be split per word.
_SEPARATOR = b" ~"
_VALIDATION_TEXT = (
    "It's 42  o'clock,\n\n isn't it ? Ça va  très bien... of the U.S.\nThe end, etc. "
)


def read_definition(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON file, by default ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.stat().st_size > MAX_DEFINITION_BYTES:
        raise SizeLimitError(f"{file} is too large to send to every executor")
    definition = file.read_text(encoding="utf-8")
    if not Codec(definition).separates_words():
        raise InvalidInput(
            f"the tokenizer in {file} does not encode words independently of each other"
        )
    return definition


class Codec:
    """Convert between UTF-8 text and token ids packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = _PieceIdCache(self._tokenizer)
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def separates_words(self) -> bool:
        return self.encode_all([_VALIDATION_TEXT.encode()]) == [
            self.encode(_VALIDATION_TEXT.encode())
        ]

    def encode(self, text: bytes) -> bytes:
        """Encode one text with the underlying tokenizer, without splitting it into pieces first."""
        return self._pieces[text]

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of texts with one cache lookup per distinct piece."""
        joined = _TEXT_END.join([*texts, b""])
        ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        is_boundary = _piece_starts(joined)
        is_boundary[ends] = is_boundary[ends[1:] - 1] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        ids = pa.array(
            self._pieces.of_all(pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids_per_text = pa.ListArray.from_arrays(
            offsets.searchsorted(ends), ids.take(pieces.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def narrowed(self, packed: bytes) -> bytes:
        """Downcast packed ids to the smallest integer type that fits the vocabulary, to reduce shuffle size."""
        return (
            np.frombuffer(packed, "<u4")
            .astype(np.min_scalar_type(len(self._tokens)))
            .tobytes()
        )

    def widened(self, downcast_ids: bytes) -> bytes:
        return (
            np.frombuffer(downcast_ids, np.min_scalar_type(len(self._tokens)))
            .astype("<u4")
            .tobytes()
        )

    def decode(self, packed: Sequence[bytes]) -> pa.Array:
        """Decode each id sequence to text, including special tokens. Unknown ids are skipped."""
        sequences = [np.frombuffer(ids, "<u4") for ids in packed]
        if self._tokenizer.decoder is not None:
            return pa.array(
                [
                    self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                    for ids in sequences
                ]
            )
        valid_ids = pa.array(
            [ids[ids < len(self._tokens)] for ids in sequences], pa.list_(pa.uint32())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                valid_ids.offsets, self._tokens.take(valid_ids.values)
            ),
            " ",
        )


def _piece_starts(text: bytes) -> np.ndarray:
    """Mark boundaries that tokens never cross: word starts, periods and commas after a letter, and line starts."""
    data = np.frombuffer(text, np.uint8)
    is_boundary = np.zeros(len(text) + 1, bool)
    tables = _IS_VISIBLE, _IS_GRAPHIC, _IS_LETTER
    is_visible, is_graphic, is_letter = (
        np.frombuffer(text.translate(table), bool) for table in tables
    )
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_boundary


class _PieceIdCache(dict):
    """Lazy cache of token ids per piece. Evicts the newer half when full, since frequent pieces appear early."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({_TEXT_END: b""})
        self._tokenizer = tokenizer
        self._divider = self._encoded(_SEPARATOR)

    def __missing__(self, piece: bytes) -> bytes:
        packed = self._encoded(piece)
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._make_room()
            self[piece] = packed
        return packed

    def of_all(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's ids. Uncached words are batched because call overhead outweighs the BPE merges."""
        results = list(map(self.get, pieces))
        uncached_word_indices = []
        for index in [index for index, packed in enumerate(results) if packed is None]:
            piece = pieces[index]
            if len(piece) <= _MAX_CACHED_PIECE_BYTES and WORD_START.match(piece):
                uncached_word_indices.append(index)
            else:
                results[index] = self[piece]
        for start in range(0, len(uncached_word_indices), _WORDS_PER_CALL):
            batch_indices = uncached_word_indices[start : start + _WORDS_PER_CALL]
            for index, packed in zip(
                batch_indices,
                self._of_new_words([pieces[index] for index in batch_indices]),
            ):
                results[index] = packed
        return results

    def _of_new_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words in one call, or individually if the separator is not one token or its id occurs in a word."""
        packed = self._encoded(_SEPARATOR.join(words))
        splits = np.flatnonzero(
            np.frombuffer(packed, "<u4") == int.from_bytes(self._divider[:4], "little")
        )
        if len(self._divider) != 4 or len(splits) != len(words) - 1:
            return [self[word] for word in words]
        word_ids = [
            packed[start + 4 : stop]
            for start, stop in pairwise([-4, *(4 * splits).tolist(), len(packed)])
        ]
        self._make_room()
        self.update(zip(words, word_ids))
        return word_ids

    def _encoded(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _make_room(self) -> None:
        if len(self) >= _MAX_CACHED_PIECES:
            for _ in range(_MAX_CACHED_PIECES // 2):
                self.popitem()
