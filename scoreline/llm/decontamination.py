"""Benchmark passages inside documents, found within a bounded edit distance.

An item matches where a document holds a run of words at most a given share of edits away.
Candidates come from locality-sensitive hashing.  The CGK embedding walks through a word
sequence, and at every step a random bit of the current word decides whether to move on;
sequences at a small edit distance meet again after an edit, so their walks agree at most
steps.  A signature is the words read at a few sampled steps; independent walks are repeated
until nearly every true match shares one.  Walks start all along an item and at every word of a
document, so a match is found wherever its edits are.  Candidates are then verified by exact
alignment.

Signatures are only taken where enough runs of a few words also stand in some item.  Every edit
breaks a bounded number of an item's runs, so a true match always keeps that many of them close
together and nothing is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm import hashing
from scoreline.llm.components import stored
from scoreline.session import ship_package

MAP_BITS = 24  # of the bitmaps of item runs and item signatures: 2 MB each at any number of items


@dataclass(frozen=True)
class Walks:
    """The random walks: how many, how long, at which steps each reads a word, and where they start in items."""

    repeats: int = 24
    samples: int = 3
    steps: int = 30
    seed: int = 7
    spacing: int = 4  # words between two starts in an item

    def starts(self, size: int) -> np.ndarray:
        """Starts in an item of ``size`` words; the last ones leave a walk some words to read."""
        return np.arange(0, max(size - 2 * self.spacing, 1), self.spacing)

    def signatures(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One 64-bit signature for every start (row) and walk (column)."""
        random = np.random.default_rng(self.seed)
        scale = random.integers(1, 1 << 63, (self.steps, self.repeats), np.uint64) | np.uint64(1)
        reads = random.random((self.steps, self.repeats)).argsort(axis=0) < self.samples
        padded = np.append(words, np.uint64(0))
        at = np.repeat(starts[:, None], self.repeats, axis=1)
        out = np.tile(hashing.mix(np.arange(1, self.repeats + 1, dtype=np.uint64)), (len(starts), 1))
        for step in range(self.steps):
            word = padded[np.minimum(at, len(words))]
            out = np.where(reads[step], hashing.mix(out ^ word), out)
            at += (hashing.mix(word * scale[step]) >> np.uint64(63)).astype(np.int64)
        return out


def _edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn a run of ``words`` into ``item``; the run's start and end."""
    cost = np.zeros(len(words) + 1, np.int64)
    start = np.arange(len(words) + 1)
    steps = np.arange(len(words) + 1)
    for k, word in enumerate(item):
        swap = cost[:-1] + (words != word)
        best, origin = cost + 1, start.copy()
        better = swap < best[1:]
        best[1:] = np.where(better, swap, best[1:])
        origin[1:] = np.where(better, start[:-1], origin[1:])
        # extra words of the text: the cheapest earlier column plus the distance from it
        base = best - steps
        low = np.minimum.accumulate(base)
        source = np.maximum.accumulate(np.where(base == low, steps, 0))
        cost, start = low + steps, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


def _shared_runs(low: int, high: int, allowed) -> tuple[int, int]:
    """Run length, and how many unchanged runs any item of ``low`` to ``high`` words must keep."""
    for run in (3, 2, 1):
        least = min(n - run + 1 - run * allowed(n) for n in range(low, high + 1))
        if least > 0:
            return run, least
    return 1, 1


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of lists, and where each list starts."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _common_runs(items: tuple[np.ndarray, np.ndarray], texts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For every pair of an item and a text, how many of the item's runs of three words the text holds too."""
    runs = []
    for words, starts in (items, texts):
        pair = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        last = np.flatnonzero(pair[2:] == pair[:-2]) + 2
        word = words.view(np.uint64)
        mixed = hashing.mix(hashing.mix(hashing.mix(word[last - 2]) ^ word[last - 1]) ^ word[last])
        runs.append((pair[last], hashing.mix(mixed ^ pair[last].astype(np.uint64))))
    (pair, own), (_, other) = runs
    return np.bincount(pair[np.isin(own, other)], minlength=len(items[1]) - 1)


def _dense(hits: np.ndarray, doc: np.ndarray, least: int, span: int) -> np.ndarray:
    """Positions with at least ``least`` of them inside some ``span`` words of one row."""
    last = hits[least - 1:]
    first = hits[:len(last)]
    edge = np.zeros(len(hits) + 1, np.int64)
    starts = np.flatnonzero((last - first <= span) & (doc[last] == doc[first]))
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + least, -1)
    return hits[np.cumsum(edge)[:-1] > 0]


def _bits(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """Bitmap of hashed values, put together from 64-bit blocks that are combined in Spark."""
    place = F.shiftrightunsigned(column, 64 - MAP_BITS)
    blocks = rows.groupBy(F.shiftright(place, 6).alias("block")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - MAP_BITS}) & 63 as int))")).alias("bits"))
    found = blocks.toPandas()
    packed = np.zeros(1 << (MAP_BITS - 6), np.int64)
    packed[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return packed.view(np.uint64)


def _in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = _bits(values)
    return (bitmap[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
                  walks: Walks = Walks()) -> DataFrame:
    """Every (document, item) pair where the document holds the item's text nearly unchanged.

    A pair qualifies if some run of the document's words is at most ``(1 - similarity)`` times
    the item's length in word edits away from the item.  Case is ignored, words are split at
    white space.  Returns ``id_col``, ``item_col``, ``first_word`` and ``n_words`` of the best
    run, and ``edits``; one row per pair.  Documents and items without words match nothing;
    equal items match the same documents; without items the result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    item_kind = items.schema[item_col].dataType.simpleString()
    allowed = lambda n: int((1 - similarity) * n + 1e-9)

    def read_items(batches):
        for batch in batches:
            found = hashing.words(batch.column(1), fold_case=True)
            cuts = np.searchsorted(found.doc, np.arange(found.rows + 1))
            texts = [found.hashes[0][a:b] for a, b in zip(cuts, cuts[1:])]
            marks = [np.unique(walks.signatures(t, walks.starts(len(t)))) if len(t) else t for t in texts]
            lists = [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (texts, marks)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["item", "item_words", "marks"])

    known = items.select(item_col, item_text_col).mapInArrow(
        read_items, f"item {item_kind}, item_words array<long>, marks array<long>").filter(F.size("item_words") > 0)
    known = known.withColumn("entry", F.xxhash64("item", "item_words"))
    sizes = known.agg(F.min(F.size("item_words")).alias("low"), F.max(F.size("item_words")).alias("high")).first()
    low, high = sizes["low"] or 1, sizes["high"] or 1
    run, least = _shared_runs(low, high, allowed)

    def runs(batches):
        for batch in batches:
            rows = [np.array(x, np.int64).view(np.uint64) for x in batch["item_words"].to_pylist()]
            doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            words = hashing.Words(len(rows), doc, doc, doc, [np.concatenate([*rows, np.zeros(0, np.uint64)])])
            yield pa.RecordBatch.from_arrays([pa.array(words.windows(run)[1].view(np.int64))], ["run"])

    maps = spark.sparkContext.broadcast((
        _bitmap(known.select("item_words").mapInArrow(runs, "run long"), "run"),
        _bitmap(known.select(F.explode("marks").alias("mark")), "mark")))
    reach = high + allowed(high) + 1

    def read_docs(batches):
        run_map, mark_map = maps.value
        for batch in batches:
            found = hashing.words(batch.column(1), fold_case=True)
            first, prints = found.windows(run)
            hits = _dense(first[_in(run_map, prints)], found.doc, least, high + allowed(high))
            rows, begins, texts, marks = [], [], [], []
            cuts = np.searchsorted(found.doc, np.arange(found.rows + 1))
            breaks = (np.diff(hits) > reach) | (np.diff(found.doc[hits]) > 0)
            for group in np.split(hits, np.flatnonzero(breaks) + 1) if len(hits) else []:
                row = int(found.doc[group[0]])
                a, b = max(cuts[row], group[0] - reach), min(cuts[row + 1], group[-1] + run + reach)
                words = found.hashes[0][a:b]
                signs = np.unique(walks.signatures(words, np.arange(len(words))))
                signs = signs[_in(mark_map, signs)]
                if len(signs):
                    rows.append(row)
                    begins.append(int(a - cuts[row]))
                    texts.append(words.view(np.int64))
                    marks.append(signs.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(begins, pa.int64()),
                 pa.array(texts, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                ["id", "begin", "words", "marks"])

    places = docs.select(id_col, text_col).mapInArrow(
        read_docs, f"id {kind}, begin long, words array<long>, marks array<long>")
    places = stored(places.withColumn("place", F.xxhash64("id", "begin", "words")), "passages")
    # a match shares many marks, so the words only join once its pair is known
    pairs = (places.select("place", F.explode("marks").alias("mark"))
             .join(known.select("entry", F.explode("marks").alias("mark")), "mark")
             .select("place", "entry").distinct()
             .join(known.select("entry", "item", "item_words"), "entry")
             .join(places.drop("marks"), "place").select("id", "begin", "words", "item", "item_words"))

    def verify(batches):
        for batch in batches:
            (item, at), (words, begins) = (_lists(batch[c]) for c in ("item_words", "words"))
            size = np.diff(at)
            most = np.array([allowed(n) for n in size.tolist()], np.int64)
            # an edit changes three runs at most, so a match keeps all the others
            likely = np.flatnonzero(_common_runs((item, at), (words, begins)) >= size - 2 - 3 * most)
            rows = []
            for k in likely.tolist():
                edits, start, end = _edits(item[at[k]:at[k + 1]], words[begins[k]:begins[k + 1]])
                if edits <= most[k]:
                    rows.append((k, start, end - start, edits))
            row, start, size, edits = np.array(rows, np.int64).reshape(-1, 4).T
            chosen = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [chosen["id"], chosen["item"], pa.array(chosen["begin"].to_numpy() + start), pa.array(size), pa.array(edits)],
                ["id", "item", "first_word", "n_words", "edits"])

    found = pairs.mapInArrow(verify, f"id {kind}, item {item_kind}, first_word long, n_words long, edits long")
    best = found.groupBy("id", "item").agg(F.min(F.struct("edits", "first_word", "n_words")).alias("b"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "b.first_word", "b.n_words", "b.edits")
