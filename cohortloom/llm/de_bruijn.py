"""Executor-side batch functions for ``substring_dedup``, which documents the algorithm.

Windows are indexed by their first word, across all texts in a chunk. A ``holder`` is a hash that
references the source text. Lists of selected keys arrive per text, but selection is global, so the
lists in a chunk are combined for lookups.
"""

from __future__ import annotations

from hashlib import sha256
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.words import WordSpans, sliding_window_reduce, compute_window_hashes

_DIGEST_BYTES = 16


def minimisers(chunk: pa.RecordBatch, window: int) -> dict[str, Any]:
    """Return one row per text position that is the minimiser of at least one window."""
    words = WordSpans(chunk["text"])
    min_hashes, last_hashes = _min_and_last_ngram_hashes(words, window)
    is_window = words.within_one_text(window)
    same_as_prev = np.zeros_like(is_window)
    same_as_prev[1:] = (
        is_window[:-1]
        & (min_hashes[1:] == min_hashes[:-1])
        & (min_hashes[1:] != last_hashes[1:])
    )
    positions = np.flatnonzero(is_window & ~same_as_prev)
    return {
        "key": min_hashes[positions],
        "holder": chunk["holder"].take(words.owner[positions]),
    }


def walks(chunk: pa.RecordBatch, window: int) -> dict[str, Any]:
    """Return the runs of windows with ``repeated`` minimisers, with whitespace normalised."""
    words = WordSpans(chunk["text"])
    min_hashes, _ = _min_and_last_ngram_hashes(words, window)
    is_candidate = _is_in_lists(min_hashes, chunk["repeated"]) & words.within_one_text(
        window
    )
    bounds = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
    starts = bounds[0::2]
    ends = bounds[1::2] + window - 2
    text_indices = words.owner[starts]
    return {
        "doc": chunk["doc"].take(text_indices),
        "start": starts - words.firsts[text_indices],
        "text": [
            b" ".join(passage.split()) for passage in words.passages(starts, ends)
        ],
    }


def edges(chunk: pa.RecordBatch, window: int) -> dict[str, Any]:
    """Return each edge with the hashes of its previous and next words (zero at walk boundaries)."""
    words = WordSpans(chunk["text"])
    is_edge = words.within_one_text(window)
    positions = np.flatnonzero(is_edge)
    padded_hashes = np.pad(words.hashes.view(np.int64), 1)
    is_edge_padded = np.pad(is_edge, 1)
    return {
        "key": compute_window_hashes(words.hashes, window).view(np.int64)[positions],
        "holder": chunk["holder"].take(words.owner[positions]),
        "before": np.where(is_edge_padded[positions], padded_hashes[positions], 0),
        "after": np.where(
            is_edge_padded[positions + 2], padded_hashes[positions + window + 1], 0
        ),
    }


def paths(chunk: pa.RecordBatch, window: int) -> dict[str, Any]:
    """Split each walk before its ``merges`` and after its ``forks``, and hash each segment."""
    words = WordSpans(chunk["text"])
    keys = compute_window_hashes(words.hashes, window).view(np.int64)
    is_edge = words.within_one_text(window)
    is_edge_padded = np.pad(is_edge, 1)
    is_merge = np.pad(_is_in_lists(keys, chunk["merges"]), (0, 1))
    is_fork = np.pad(_is_in_lists(keys, chunk["forks"]), (1, 0))
    is_boundary = ~is_edge_padded[:-1] | ~is_edge_padded[1:] | is_fork | is_merge
    starts = np.flatnonzero(is_edge & is_boundary[:-1])
    ends = np.flatnonzero(is_edge & is_boundary[1:]) + window - 1
    text_indices = words.owner[starts]
    return {
        "path": [
            sha256(text).digest()[:_DIGEST_BYTES]
            for text in words.passages(starts, ends)
        ],
        "doc": chunk["doc"].take(text_indices),
        "start": chunk["start"].to_numpy()[text_indices]
        + starts
        - words.firsts[text_indices],
        "n_words": ends - starts + 1,
    }


def without_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the words in ``spans`` and their trailing whitespace; return texts and word counts."""
    words = WordSpans(texts)
    n_words = len(words.starts)
    flat_spans = spans.flatten()
    offsets = np.repeat(
        words.firsts[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = offsets + flat_spans.field("start").to_numpy()
    stops = starts + flat_spans.field("n_words").to_numpy()
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        stops, minlength=n_words + 1
    )
    removed_indices = np.flatnonzero(np.cumsum(deltas))
    text_indices = words.owner[removed_indices]

    next_starts = np.append(words.starts, len(words.joined))[removed_indices + 1]
    toggles = np.zeros(len(words.joined), bool)
    toggles[words.starts[removed_indices]] = True
    toggles[np.minimum(next_starts, words.text_starts[text_indices + 1] - 1)] ^= True
    keep_mask = ~np.logical_xor.accumulate(toggles)

    n_removed = np.bincount(text_indices, minlength=len(texts))
    cleaned_texts = texts.to_pylist()
    for i in np.flatnonzero(n_removed):
        byte_range = slice(words.text_starts[i], words.text_starts[i + 1] - 1)
        cleaned_texts[i] = words.bytes[byte_range][keep_mask[byte_range]].tobytes()
    columns = [pa.array(cleaned_texts, pa.binary()), words.counts, n_removed]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _min_and_last_ngram_hashes(
    words: WordSpans, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash and the last n-gram hash of each window."""
    ngram_size = max(1, 2 * window // 5)
    ngram_hashes = compute_window_hashes(words.hashes, ngram_size).view(np.int64)
    n_ngrams = window - ngram_size + 1
    return (
        sliding_window_reduce(np.minimum, ngram_hashes, n_ngrams),
        ngram_hashes[n_ngrams - 1 :],
    )


def _is_in_lists(keys: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    return pc.is_in(pa.array(keys), lists.flatten()).to_numpy(zero_copy_only=False)
