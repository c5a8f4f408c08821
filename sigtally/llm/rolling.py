"""Hashes of all substrings of a text from one pass over its bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Substrings:
    """Prefix sums over ``data`` that give the hash of any substring in constant time."""

    def __init__(self, data: bytes):
        size = len(data) + 1
        if len(_powers[0]) < size:
            for k, base in enumerate((_BASE, _INVERSE)):
                steps = np.full(2 * size, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(_LETTERS[np.frombuffer(data, np.uint8)] * _powers[0][: size - 1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the substrings from each start to before each end; equal text gives equal hashes."""
        return mixed((self.sums[end] - self.sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))
