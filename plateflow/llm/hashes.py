"""Vectorised polynomial hashes of byte ranges."""

from __future__ import annotations

import numpy as np

# Any odd base with well-spread bits; powers are kept for buffers of at least so many bytes.
_BASE = 0x9E3779B97F4A7C15
LEAST_POWERS = 1 << 21
_U = np.uint64


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[_U(1)], np.full(count, base, _U)]), dtype=_U)


class PrefixHashes:
    """Polynomial hashes (modulo 2**64) of all prefixes of a buffer, from which any range's hash follows."""

    forward = back = np.ones(1, _U)

    def __init__(self, data: bytes):
        size = len(data)
        if len(PrefixHashes.forward) <= size:
            PrefixHashes.forward = _powers(_BASE, max(size, LEAST_POWERS))
            PrefixHashes.back = _powers(pow(_BASE, -1, 2**64), max(size, LEAST_POWERS))
        self.data = np.frombuffer(data, np.uint8)
        values = self.data.astype(_U) + _U(1)
        self.sums = np.concatenate([[_U(0)], np.cumsum(values * self.forward[:size], dtype=_U)])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def grams(self, length: int) -> np.ndarray:
        """Mixed hashes of all ranges of ``length`` bytes."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))
