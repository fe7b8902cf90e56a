"""Hashes of many stretches of bytes at once.

A stretch is hashed as a polynomial over its bytes, modulo 2**64. With running
sums over the whole text, the hash of any stretch is one subtraction and one
product, so hashing every window of a text costs a few array operations. Each
byte first becomes a random 64-bit number, and the result is mixed, so that
different stretches share a hash by chance only, about once in 2**64 pairs.
"""

from __future__ import annotations

import numpy as np

_DRAW = np.random.default_rng(20_240_229)
_BYTES = _DRAW.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class StretchHashes:
    """Hashes of stretches of the byte array ``data``."""

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(StretchHashes._up):
            size = max(1 << 16, 1 << len(data).bit_length())
            StretchHashes._up = _powers(_BASE, size)
            StretchHashes._down = _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self._up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each pair of start and end."""
        return mix((self.sums[ends] - self.sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the stretch of ``width`` bytes at every place that has one."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self._down[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread a difference in any bit over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))
