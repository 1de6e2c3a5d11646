"""Vectorized Rabin-Karp hashes over ranges of a sequence, computed from prefix sums modulo 2**64."""

from __future__ import annotations

import numpy as np

# Bases must be odd to be invertible modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class RollingHash:
    """Position-independent polynomial hash: ``v[0], ..., v[k - 1]`` hashes to the sum of ``v[i] * base ** (i + 1)``."""

    def __init__(self, base: int = BASES[0]):
        self.base = base
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def of_windows(self, values: np.ndarray, width: int) -> np.ndarray:
        sums = self._prefix_sums(values)
        hashes = sums[width:] - sums[:-width]
        hashes *= self.inverses[: len(hashes)]
        return hashes

    def of_ranges(
        self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        sums = self._prefix_sums(values)
        return (sums.take(stops) - sums.take(starts)) * self.inverses.take(starts)

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self.powers):
            capacity = len(values) + len(values) // 8
            self.powers = np.cumprod(np.full(capacity, self.base, np.uint64))
            self.inverses = np.cumprod(
                np.full(capacity, pow(self.base, -1, 2**64), np.uint64)
            ) * np.uint64(self.base)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self.powers[: len(values)], out=sums[1:])
        return np.cumsum(sums, out=sums)
