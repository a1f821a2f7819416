"""Vectorised memoisation of a function over arrays of short byte strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cohortloom.functions.hashing import mix64

SLOTS = 1 << 21

# Field layout: up to 23 zero-padded data bytes, then one byte holding the length plus one.
# An all-zero field is unset.
_FIELD_BYTES = 24
_USED_BYTE_MASKS = (np.arange(_FIELD_BYTES) < np.arange(_FIELD_BYTES)[:, None]).astype(
    np.uint8
)


class PieceCache:
    """A fixed-size, direct-mapped cache: each piece hashes to one slot and evicts its entry.

    Full keys are compared, so hash collisions never return a wrong value. If a piece or its value
    is too long for a field, it is not cached and is recomputed every time.
    """

    def __init__(self, function: Callable[[bytes], bytes]):
        self._function = function
        self._table = np.zeros((SLOTS, 2, _FIELD_BYTES // 8), np.uint64)

    def values_of(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the function's result for each piece, computing only the cache misses."""
        keys, key_fits = _pack_fields(pieces)
        slots = (
            mix64(mix64(mix64(keys[:, 0]) ^ keys[:, 1]) ^ keys[:, 2]) % len(self._table)
        ).view("q")
        entries = self._table.take(slots, axis=0)
        is_miss = ~key_fits | (entries[:, 0] != keys).any(axis=1)

        computed = map(
            self._function, pieces.filter(is_miss).to_numpy(zero_copy_only=False)
        )
        computed = pa.array(list(computed), pa.large_binary())
        values, cacheable = _pack_fields(computed)
        cacheable &= key_fits[is_miss]
        self._table[slots[is_miss][cacheable]] = np.stack(
            [keys[is_miss], values], axis=1
        )[cacheable]
        return pc.replace_with_mask(_unpack_fields(entries[:, 1]), is_miss, computed)


def to_binary_array(
    offsets: np.ndarray, data: bytes | np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _pack_fields(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Pack an unsliced array into fixed-width fields; also return a mask of strings that fit."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    fits = np.diff(offsets) < _FIELD_BYTES
    lengths = np.diff(offsets) * fits
    padded = np.pad(np.frombuffer(data, np.uint8), (0, _FIELD_BYTES))
    fields = (
        sliding_window_view(padded, _FIELD_BYTES)[offsets[:-1]]
        * _USED_BYTE_MASKS[lengths]
    )
    fields[:, -1] = lengths + fits
    return fields.view(np.uint64), fits


def _unpack_fields(fields: np.ndarray) -> pa.LargeBinaryArray:
    data = np.ascontiguousarray(fields).view(np.uint8)
    starts = np.arange(len(fields)) * _FIELD_BYTES
    offsets = np.append(
        np.column_stack([starts, starts + data[:, -1].clip(1) - 1]), data.size
    )
    return to_binary_array(offsets, data).take(np.arange(0, 2 * len(fields), 2))
