"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from cohortloom.functions.hashing import GOLDEN, mix64

_LOW_BYTE_MASKS = np.uint64([(1 << 8 * n) - 1 for n in range(9)])
_SHORT_WORD_BYTES = 32


class WordSpans:
    """Byte spans of words split on ASCII whitespace, indexed across all texts in a batch.

    Word ``i`` is ``joined[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` starts
    at byte offset ``text_starts[t]`` and word index ``firsts[t]``, and has ``counts[t]`` words.
    """

    def __init__(self, texts: pa.Array):
        contents = texts.fill_null(b"").to_pylist()
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        self.joined = b" ".join([b"", *contents, b" " * 8])
        self.bytes = np.frombuffer(self.joined, np.uint8)
        is_whitespace = (self.bytes == 0x20) | (
            (self.bytes >= 0x09) & (self.bytes <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(content) + 1 for content in contents)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.owner = np.repeat(np.arange(len(contents)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            blocks = uint64_view[self.starts[remaining] + offset] & masks
            hashes[remaining] = mix64(hashes[remaining] ^ blocks)
            remaining = np.flatnonzero(lengths > offset + 8)
        for i in remaining:
            hashes[i] = xxh64_intdigest(self.joined[self.starts[i] : self.ends[i]])
        return hashes

    def within_one_text(self, length: int) -> np.ndarray:
        """Return a mask of the ``length``-word windows that do not cross a text boundary."""
        end_text_ids = self.owner[length - 1 :]
        return self.owner[: len(end_text_ids)] == end_text_ids

    def passages(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[bytes]:
        """Return the bytes spanned by each inclusive range of word indices."""
        bounds = zip(
            self.starts[first_indices].tolist(), self.ends[last_indices].tolist()
        )
        return [self.joined[start:end] for start, end in bounds]


def compute_window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``length`` hashes."""
    return sliding_window_reduce(
        lambda left, right: mix64(left * GOLDEN + right), hashes, length
    )


def sliding_window_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    length: int,
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeatedly doubling the window size.

    The two sub-windows merged by ``combine`` may overlap.
    """
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values
