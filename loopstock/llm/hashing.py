"""Hashes of every substring of a byte array, computed with array operations.

A polynomial hash modulo 2**64 over all prefixes gives the hash of any
substring by one subtraction and one multiplication.  The odd base has an
inverse, so equal substrings hash alike wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SubstringHashes:
    """Hashes of substrings of ``data`` (bytes as an array)."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        n = len(data) + 1
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        self.inverse = np.full(n, pow(base, -1, 1 << 64), np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.prefix = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])
