"""Keyed pseudorandom permutations of 0 .. n-1, computed for any index alone."""

from __future__ import annotations

import numpy as np


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """Scrambled 64-bit integers (multiply and shift)."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where a Feistel network over the next even number of bits sends each
    index; results of ``n`` or more walk on along their cycle until they are
    below it, so that 0 .. n-1 is mapped onto itself."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = [int(k) for k in _mixed(np.arange(1, rounds + 1, dtype=np.uint64), key & (2**63 - 1))]
    out = np.array(index, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> shift, x & low
        for k in keys:
            left, right = right, left ^ (_mixed(right, k) & low)
        out[walking] = x = (left << shift) | right
        walking = walking[x >= np.uint64(n)]
    return out.astype(np.int64)
