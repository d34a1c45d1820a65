"""Documents as sets of word n-grams, and groups of documents whose sets are similar."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm import hashing
from scoreline.llm.components import stored
from scoreline.llm.linked_sets import connect, led
from scoreline.session import ship_package

_READ_BYTES = 2 << 20
_VALUE_BITS = np.uint64(48)  # of an element's fingerprint; the row within a block has the rest


def shingle_sets(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every text, one text after the other, and where each one starts.

    A text with fewer words has its whole sequence as the only element.
    """
    found = hashing.words(texts, fold_case=True)
    first, prints = found.windows(words)
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < words))
    begin = np.searchsorted(found.doc, short)
    whole = np.array([hashing.mix(np.bitwise_xor.reduce(hashing.mix(found.hashes[0][b:b + n] + np.arange(n, dtype=np.uint64))))
                      for b, n in zip(begin, counts[short])], np.uint64)
    doc = np.concatenate([found.doc[first], short])
    values = np.concatenate([prints, whole]) >> (np.uint64(64) - _VALUE_BITS)
    order = np.argsort(doc, kind="stable") if len(short) else slice(None)
    doc, values = doc[order], values[order]
    sets, sizes, block = [], np.zeros(found.rows, np.int64), 1 << 16
    for low in range(0, found.rows, block):
        a, b = np.searchsorted(doc, [low, low + block])
        keyed = np.sort((doc[a:b] - low).astype(np.uint64) << _VALUE_BITS | values[a:b])
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
        sets.append(keyed & ((np.uint64(1) << _VALUE_BITS) - np.uint64(1)))
        rows = min(block, found.rows - low)
        sizes[low:low + rows] = np.bincount((keyed >> _VALUE_BITS).astype(np.int64), minlength=rows)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(sizes)])


def read_sets(batches, words: int):
    """Ids, elements and starts of every set, from batches of (id, text) taken a few megabytes at a time."""
    for batch in batches:
        _, limits = hashing.raw(batch.column(1))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(limits, limits[low] + _READ_BYTES, "right")) - 1)
            part = batch.slice(low, high - low)
            yield part.column(0), *shingle_sets(pa.chunked_array([part.column(1)]), words)
            low = high


def fingerprints(values: np.ndarray, starts: np.ndarray, salt: int) -> np.ndarray:
    """A fingerprint of every whole set."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashing.mix(values * np.uint64(2) + np.uint64(salt)), dtype=np.uint64)])
    return (running[starts[1:]] - running[starts[:-1]]).view(np.int64)


def group_similar(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int,
                  sign: Callable[[np.ndarray, np.ndarray], pa.Array], signature: str, keys: Callable[[Column], Column]) -> DataFrame:
    """``id, n_shingles, component_id`` of documents linked by a similarity of ``percent`` hundredths.

    ``sign`` turns elements and starts of sets into an array of type ``signature``, and ``keys`` turns
    that into an array of 64-bit keys; similar sets share at least one.  Equal sets are joined first
    and represented by their smallest id.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batches):
        for ids, values, starts in read_sets(batches, words):
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(starts)), *[pa.array(fingerprints(values, starts, s)) for s in (1, 2)],
                                              sign(values, starts)], ["id", "n", "p", "q", "signature"])

    measured = stored(texts.mapInArrow(measure, f"id {kind}, n long, p long, q long, signature {signature}"), "similar")
    equal = measured.filter("n > 0 and id is not null").groupBy("n", "p", "q").agg(
        F.min("id").alias("id"), F.any_value("signature").alias("signature"))
    equal = stored(equal, "similar")
    spokes = stored(led(equal.select("id", F.explode(keys(F.col("signature"))).alias("key"))), "similar")

    def elements(batches):
        for ids, values, starts in read_sets(batches, words):
            sets = [values[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(starts)), pa.array(sets, pa.binary())], ["id", "n", "elements"])

    candidates = texts.join(spokes.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    sets = stored(candidates.mapInArrow(elements, f"id {kind}, n long, elements binary"), "similar")
    groups = equal.join(connect(spokes, sets, percent), "id", "left").select("n", "p", "q", F.coalesce("component", "id").alias("c"))
    return measured.join(groups, ["n", "p", "q"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("c", "id").alias("component_id"))
