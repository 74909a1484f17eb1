"""Vectorised 64-bit hashing of NumPy arrays."""

from __future__ import annotations

import numpy as np

# Constants of the SplitMix64 generator, all odd.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash ``values`` with the SplitMix64 mixing function. Distinct inputs map to distinct 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    mixed = left * MIX_MULTIPLIER_1
    mixed += right
    mixed ^= mixed >> 29
    mixed *= MIX_MULTIPLIER_2
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def permutation_multipliers(count: int, seed: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a pseudorandom permutation of the 64-bit hashes."""
    return combine(mix64(np.full(count, seed)), mix64(np.arange(count))) | 1
