"""Fingerprints of words and word sequences, computed on whole Arrow text columns at once.

A column's UTF-8 bytes are read as one NumPy array.  Words are the runs between ASCII white
space (0x20, 0x09-0x0D).  A word's fingerprint is a polynomial over its bytes with random
byte values, taken modulo 2**64 as a difference of running sums, so the cost per byte does
not depend on the length of a word or of a sequence.  Two independent seeds give 128 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def _byte_values(seed: int, fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _scales(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_prints(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fingerprints of the byte spans ``starts`` to ``ends`` of one array of bytes."""
    return _runs(_byte_values(seed + 1, False)[chars], starts, ends)


@dataclass
class Words:
    """Words of a text column in order: row index, byte span within the row, fingerprints."""

    rows: int
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: list[np.ndarray]

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``size`` words inside one row."""
        n = len(self.doc) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return first, _runs(self.hashes[seed], first, first + size)

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.rows)


def raw(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the row boundaries in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False, seeds: int = 1) -> Words:
    """Splits and fingerprints a text column; ``fold_case`` reads A-Z as a-z."""
    data, offsets = raw(texts)
    tables = [_byte_values(seed + 1, fold_case) for seed in range(seeds)]
    parts: list[tuple] = []
    i, rows = 0, len(offsets) - 1
    while i < rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        base, stop = offsets[i], offsets[j]
        if stop > base:
            chars = data[base:stop]
            letter = ~_SPACE[chars]
            first, last = letter.copy(), letter.copy()
            first[1:] &= ~letter[:-1]
            last[:-1] &= ~letter[1:]
            heads, tails = offsets[i:j] - base, offsets[i + 1:j + 1] - base
            heads = heads[heads < len(chars)]
            first[heads] = letter[heads]
            inner = tails[tails > 0] - 1
            last[inner] = letter[inner]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            doc = np.searchsorted(tails, starts, "right") + i
            shift = offsets[doc] - base
            parts.append((doc, starts - shift, ends - shift, *[_runs(t[chars], starts, ends) for t in tables]))
        i = j
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(rows, none, none, none, [np.zeros(0, np.uint64)] * seeds)
    doc, start, end, *hashes = (np.concatenate(x) for x in zip(*parts))
    return Words(rows, doc, start, end, hashes)
