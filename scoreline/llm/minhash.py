"""Min-wise signatures of sets, and the keys by which signatures at a small Hamming distance meet.

A signature keeps 16 bits of each of ``length`` independent minima.  Two sets of similarity s differ
in a binomially distributed number of these symbols, with chance 1 - s each, so a distance can be
given that similar sets stay within but for a chance below one in ten million.  Split into enough
chunks, two signatures within that distance have a chunk with at most one differing symbol; leaving
out each symbol of each chunk in turn gives keys of which they share one.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreline.llm import hashing

SYMBOL_BYTES = 2
_MISSED = 1e-7


@dataclass(frozen=True)
class Signatures:
    """Signatures for a similarity of at least ``percent`` hundredths."""

    percent: int
    length: int = 64

    @property
    def distance(self) -> int:
        """The largest number of differing symbols that similar sets are expected to have."""
        apart = 1 - self.percent / 100
        chances = [comb(self.length, k) * apart ** k * (1 - apart) ** (self.length - k) for k in range(self.length + 1)]
        return next(k for k in range(self.length + 1) if sum(chances[k + 1:]) < _MISSED)

    def chunks(self) -> list[tuple[int, int]]:
        """Ranges of symbols: one more than half the distance, so that some range has one error at most."""
        count = min(self.distance // 2 + 1, self.length // 2)
        cuts = [round(i * self.length / count) for i in range(count + 1)]
        return list(zip(cuts, cuts[1:]))

    def of(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of symbols for every set; sets follow each other in ``values``.  No set may be empty."""
        random = np.random.default_rng(11)
        salts = random.integers(1, 1 << 63, (self.length, 2), np.uint64) * np.uint64(2) + np.uint64(1)
        found = np.empty((len(starts) - 1, self.length), np.uint64)
        for i, (salt, factor) in enumerate(salts):
            found[:, i] = np.minimum.reduceat((values ^ salt) * factor, starts[:-1]) if len(found) else 0
        return hashing.mix(found).astype(np.uint16)

    def keys(self, signature: Column) -> Column:
        """All keys of a signature stored as bytes, as an array of 64-bit numbers."""
        part = lambda low, high: F.substring(signature, low * SYMBOL_BYTES + 1, (high - low) * SYMBOL_BYTES)
        return F.array(*[F.xxhash64(F.lit(left_out), part(low, left_out), part(left_out + 1, high))
                         for low, high in self.chunks() for left_out in range(low, high)])
