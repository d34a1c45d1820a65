"""Corpus-wide counts of keys, exchanged between tasks in packed form.

Documents are dealt into chunks of bounded size.  A chunk sends its distinct keys with their
local counts, packed into one binary row per key range (*bin*); each bin adds up what all
chunks sent and answers every chunk with the totals, in the order the chunk sent its keys.
A chunk that is recomputed yields the same keys in the same order, so totals are matched by
position and the keys never travel back.  One very frequent key costs one entry per chunk,
not one per occurrence, and no task holds more than a chunk or a bin.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import ship_package

CHUNK_BYTES = 8 << 20
SENT = "bin int, chunk long, pass int, width int, keys binary, counts binary"
TOTALS = "chunk long, pass int, bin int, totals binary"


def chunk_of(id_col: str, chunks: int) -> Column:
    """The chunk that a document's id names."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks))


def chunked(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES,
            carry: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Documents as (id, text, chunk, carried columns) and the number of chunks, from the bytes of all texts."""
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col)).alias("n")).first()["n"] or 0
    chunks = int(total // chunk_bytes) + 1
    dealt = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        chunk_of(id_col, chunks).alias("chunk"),
                        *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)])
    return dealt, chunks


def bins_of(keys: np.ndarray, bins: int) -> np.ndarray:
    """The key range of each 64-bit key; grows with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)


def cells(keys: np.ndarray, bins: int) -> np.ndarray:
    """Keys shortened to their range and 32 more bits, one cell of a count-min row."""
    return (bins_of(keys, bins) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _order(keys: np.ndarray) -> np.ndarray:
    """An order that sorts the keys; equal keys may come in any order.

    Sorting values is much faster than sorting places, so each place is written into the low
    bits of its key.  That is only an order by the high bits; if it isn't right, places are sorted.
    """
    bits = np.uint64(max(len(keys) - 1, 1).bit_length())
    place = np.arange(len(keys), dtype=np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)
    if len(keys) and not keys.max() >> (np.uint64(64) - bits):
        return (np.sort(keys << bits | place) & low).astype(np.int64)
    order = (np.sort(keys & ~low | place) & low).astype(np.int64)
    ranked = keys[order]
    return np.argsort(keys) if (ranked[1:] < ranked[:-1]).any() else order


def distinct(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys (rows of one or two columns), each key's place there, and counts."""
    if keys.ndim == 1:
        order = _order(keys)
        ranked = keys[order]
        new = ranked[1:] != ranked[:-1]
    else:
        order = _order(keys[:, 0])
        ranked = keys[order]
        same = ranked[1:, 0] == ranked[:-1, 0]
        if (same & (ranked[1:, 1] != ranked[:-1, 1])).any():
            order = np.lexsort((keys[:, 1], keys[:, 0]))
            ranked = keys[order]
        new = (ranked[1:] != ranked[:-1]).any(axis=1)
    heads = np.flatnonzero(np.concatenate([[True], new])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(heads, len(keys)))
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(heads)), sizes)
    counts = sizes if weights is None or not len(keys) else np.add.reduceat(weights[order].astype(np.int64), heads)
    return ranked[heads], place, counts


def _planes(values: np.ndarray) -> bytes:
    """Numbers as all first bytes, all second bytes, and so on, which compresses far better."""
    rows = np.ascontiguousarray(values)
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def _numbers(data: pa.Buffer, width: int, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind)


def pack(chunk: int, step: int, keys: np.ndarray, counts: np.ndarray, bins: int, as_cells: bool = False) -> pa.Table:
    """One row per key range that occurs among the sorted distinct ``keys``."""
    lead = keys if keys.ndim == 1 else keys[:, 0]
    home = lead >> np.uint64(32) if as_cells else bins_of(lead, bins)
    wire = keys.astype("<u4") if as_cells else np.ascontiguousarray(keys, "<u8")
    cuts = np.searchsorted(home, np.arange(bins + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    small = np.ascontiguousarray(counts, "<u4")
    return pa.table({
        "bin": pa.array(used, pa.int32()),
        "chunk": pa.array(np.full(len(used), chunk), pa.int64()),
        "pass": pa.array(np.full(len(used), step), pa.int32()),
        "width": pa.array(np.full(len(used), wire.itemsize * (1 if wire.ndim == 1 else 2)), pa.int32()),
        "keys": pa.array([_planes(wire[cuts[b]:cuts[b + 1]]) for b in used], pa.binary()),
        "counts": pa.array([_planes(small[cuts[b]:cuts[b + 1]]) for b in used], pa.binary()),
    })


def _add_up(table: pa.Table) -> pa.Table:
    """Totals over all chunks of one bin and pass, cut to what each chunk sent."""
    width = table["width"][0].as_py()
    keys = np.concatenate([_numbers(x.as_buffer(), width, "<u4" if width == 4 else "<u8") for x in table["keys"]])
    counts = np.concatenate([_numbers(x.as_buffer(), 4, "<u4")[:, 0] for x in table["counts"]])
    _, place, totals = distinct(keys if width == 16 else keys[:, 0].astype(np.uint64), counts)
    totals = totals.astype("<u8")[place]
    cuts = np.cumsum([0] + [len(x.as_buffer()) // 4 for x in table["counts"]])
    return pa.table({"chunk": table["chunk"], "pass": table["pass"], "bin": table["bin"],
                     "totals": pa.array([_planes(totals[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def totals_of(sent: DataFrame) -> DataFrame:
    """Answers to everything that the chunks sent."""
    return sent.groupBy("bin", "pass").applyInArrow(_add_up, TOTALS)


def received(answers: pa.Table, step: int) -> np.ndarray:
    """One chunk's totals of a pass, in the order of its sorted distinct keys."""
    rows = sorted((b.as_py(), t.as_buffer()) for p, b, t in zip(answers["pass"], answers["bin"], answers["totals"])
                  if p.as_py() == step)
    return np.concatenate([_numbers(t, 8, "<u8")[:, 0] for _, t in rows]) if rows else np.zeros(0, np.uint64)


def send(dealt: DataFrame, make: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """Runs ``make(chunk, documents)`` on every chunk; it returns rows of :func:`pack`."""
    return dealt.groupBy("chunk").applyInArrow(lambda key, docs: make(key[0].as_py(), docs), SENT)


def answer(dealt: DataFrame, totals: DataFrame, make: Callable[[int, pa.Table, pa.Table], pa.Table],
           schema: str) -> DataFrame:
    """Runs ``make(chunk, documents, totals)`` on every chunk with what it was answered."""
    both = dealt.groupBy("chunk").cogroup(totals.groupBy("chunk"))
    return both.applyInArrow(lambda key, docs, got: make(key[0].as_py(), docs, got), schema)
