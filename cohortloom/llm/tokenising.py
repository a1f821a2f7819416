"""Convert texts to token ids with the ``tokenizers`` library, encoding each distinct word once.

Byte-level BPE pre-tokenises text with a fixed regex and never merges across those boundaries. Text
can therefore be split wherever the regex is guaranteed to split, and the ids of previously seen
pieces can be read from a cache. This produces the same ids several times faster. Other tokenizers
fall back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortloom.llm.piece_cache import PieceCache, to_binary_array

_BLANKS, _STOPS = " \n", ".,"

_IS_WHITESPACE = np.isin(np.arange(256), list(_BLANKS.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(_STOPS.encode()))
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
_IS_LATIN_CONTINUATION_BYTE = np.array(
    [chr(0xC0 + code % 64).isalpha() for code in range(256)]
)

# ASCII and Latin-1 letters in UTF-8. Pre-tokenisation never splits these, so they go straight to BPE.
_SINGLE_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(
    {code: 0x100 + i for i, code in enumerate(_NON_PRINTABLE_BYTES)}
)


class TextEncoder:
    """Encodes batches of texts as token ids packed in ``id_type``, the narrowest type that fits."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("H" if self.n_ids <= 1 << 16 else "I")
        self._model = self._tokenizer.model
        self._end = self._pack([end_id])
        self._may_cut = _is_plain_byte_level_bpe(json.loads(definition))
        self._cache = PieceCache(self._piece)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the end id. Null texts are treated as empty."""
        contents = texts.fill_null(b"").to_pylist()
        encoded = (
            self._by_pieces(contents) if self._may_cut else map(self._whole, contents)
        )
        return [ids + self._end for ids in encoded]

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._pack(encoding.ids)

    def _by_pieces(self, texts: list[bytes]) -> list[bytes]:
        joined = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_split = _find_safe_split_points(joined)
        is_split[text_starts] = True
        split_points = np.flatnonzero(is_split)
        pieces = to_binary_array(split_points, joined).dictionary_encode()
        encoded = self._cache.values_of(pieces.dictionary).take(pieces.indices)
        _, offsets, ids = encoded.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(split_points, text_starts)
        ]
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds.tolist())]

    def _piece(self, piece: bytes) -> bytes:
        if not _SINGLE_WORD_PATTERN.fullmatch(piece):
            return self._whole(piece)
        byte_level_text, _ = codecs.charmap_decode(piece, "strict", _BYTE_TO_UNICODE)
        return self._pack([token.id for token in self._model.tokenize(byte_level_text)])

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.id_type.char, ids).tobytes()


@lru_cache(maxsize=1)
def encoder_for(definition: str, end_id: int) -> TextEncoder:
    """Return the per-process encoder, so its piece cache is reused across tasks."""
    return TextEncoder(definition, end_id)


def _is_plain_byte_level_bpe(definition: Mapping[str, Any]) -> bool:
    """Check for plain byte-level BPE, where no token spans a ``_find_safe_split_points`` boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    may_cross_split = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_BLANKS + _STOPS)
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and not any(may_cross_split)
    )


def _find_safe_split_points(text: bytes) -> np.ndarray:
    """Return a mask of the offsets where whitespace starts or a full stop or comma follows a word.

    The mask has one entry per byte, plus one for the end of the text.
    """
    padded = np.frombuffer(b"   " + text + b"\0", np.uint8)
    positions = np.flatnonzero((_IS_WHITESPACE | _IS_PUNCTUATION).take(padded[3:]))
    current, prev1, prev2, prev3 = (padded[positions + 3 - lag] for lag in range(4))
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    may_follow_whitespace = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    follows_word = _IS_ALPHANUMERIC[prev1] | (
        (prev2 == 0xC3) & _IS_LATIN_CONTINUATION_BYTE[prev1]
    )
    is_split = np.zeros(len(text) + 1, bool)
    is_split[positions] = np.where(
        _IS_WHITESPACE[current], ~may_follow_whitespace, follows_word
    )
    return is_split
