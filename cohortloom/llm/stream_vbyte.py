"""Stream VByte encoding of 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Its length minus one is stored separately as
two bits of a control byte, with the first value in the lowest bits. Lookup tables indexed by the
control byte locate four values at once, so decoding is branchless.
"""

from __future__ import annotations

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_SIZES = _LENGTHS.sum(axis=1)
_OFFSETS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(n_values: int) -> int:
    """Return the number of control bytes needed for ``n_values`` values."""
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode the values and return the control bytes and data bytes."""
    n_padding = -len(values) % 4
    padded = np.pad(values.astype("<u4"), (0, n_padding))
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_IS_STORED.take(control, axis=0).ravel())
    return control.tobytes(), data[: len(data) - n_padding].tobytes()


def decode(control: bytes, data: bytes, n_values: int) -> np.ndarray:
    """Decode ``n_values`` integers from the output of ``encode``."""
    groups = np.frombuffer(control, np.uint8)
    sizes = _GROUP_SIZES.take(groups)
    starts = (sizes.cumsum() - sizes)[:, None] + _OFFSETS.take(groups, axis=0)
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    masks = _MASKS.take(groups, axis=0)
    return uint32_view.take(starts.ravel()[:n_values]) & masks.ravel()[:n_values]
