"""SplitMix64 hashing and deterministic random numbers for NumPy arrays."""

from __future__ import annotations

import numpy as np

# The SplitMix64 increment and its two mixing multipliers.
GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def seeded_uniforms(seeds: np.ndarray, draw_indices: range) -> np.ndarray:
    """Return uniform samples in the open interval (0, 1), one row per seed and column per draw."""
    states = (
        seeds.view(np.uint64)[:, None]
        + (np.array(draw_indices, np.uint64) + 1) * GOLDEN
    )
    return ((mix64(states) >> 12) + 0.5) / 2**52
