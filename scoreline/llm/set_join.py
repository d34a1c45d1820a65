"""Exact self-join of documents by the Jaccard similarity of their word n-grams, by PartEnum.

Sets of similar size share a band.  Two sets of a band that are similar enough differ in at most
k elements.  The domain of elements is dealt into so few parts that some part holds at most one
difference; each part is dealt again into three, and at least two of these are then equal.  So
every way to leave out one third of a part gives a signature, and similar sets share at least one.
Where nothing is left of a part, that would match every set, so such a selection gives none.  Some
spare parts make up for these; sets that lack more of them also give their first few elements in a
common order, of which similar sets share one (prefix filter).

Signatures are counted over the corpus first, and only repeated ones are looked at.

Equal sets are represented by their smallest id.  Sets that share a signature are compared exactly,
in blocks (:mod:`scoreline.llm.linked_sets`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm import hashing, key_counts
from scoreline.llm.components import stored
from scoreline.llm.linked_sets import connect, led
from scoreline.llm.shingles import fingerprints, read_sets

_SIGNATURES = 1
_BAND_GROWTH = 1.6


class Bands:
    """Size bands and the number of domain parts that each needs for a similarity in percent."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        edges = [1]
        while edges[-1] <= largest:
            edges.append(int(edges[-1] * _BAND_GROWTH) + 1)
        self.edges = np.array(edges)
        apart = (100 - percent) * 2 * (self.edges[1:] - 1) // (100 + percent)  # differences in a band
        enough = np.where(apart > 0, (apart + 2) // 2, 0)  # sets that must be equal need none
        self.spare = np.where(apart > 0, enough // 4 + 1, 0)
        self.parts = enough + self.spare

    def of(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Bands of each size: its own, and the next one if that holds similar sets; -1 for none."""
        own = np.searchsorted(self.edges, sizes, "right") - 1
        above = self.edges[np.minimum(own + 1, len(self.edges) - 1)]
        near = (100 * sizes >= self.percent * above) & (own + 1 < len(self.parts))
        return [np.where(sizes > 0, own, -1), np.where(near & (sizes > 0), own + 1, -1)]

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """How many parts suffice: one more than can hold two differences from any similar set."""
        apart = (100 - self.percent) * (sizes + 100 * sizes // self.percent) // (100 + self.percent)
        return apart // 2 + 1


def signatures(values: np.ndarray, starts: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Row and signature for every part and every third left out.

    Sets for which too many parts have a selection without elements also give one more of their
    first elements, by hash, than a similar set may lack.
    """
    sizes = np.diff(starts)
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    spread = hashing.mix(values + np.uint64(0x5851F42D4C957F2D))
    third, rest = (spread % np.uint64(3)).astype(np.int64), spread >> np.uint64(8)
    rows, found, bare = [], [], np.zeros(len(sizes), bool)
    for band in bands.of(sizes):
        dealt = np.where(band >= 0, bands.parts[band], 0)
        spare = np.where(band >= 0, bands.spare[band], 0)
        parts = np.minimum(dealt, bands.needed(sizes) + spare)
        offset = np.concatenate([[0], np.cumsum(parts)])
        part = (rest % np.maximum(dealt, 1)[row_of].astype(np.uint64)).astype(np.int64)
        inside = part < parts[row_of]
        cell = 3 * (offset[row_of[inside]] + part[inside]) + third[inside]
        sums = np.zeros(3 * offset[-1], np.uint64)
        np.add.at(sums, cell, hashing.mix(values[inside]))
        held = np.bincount(cell, minlength=len(sums)).reshape(-1, 3)
        sums = sums.reshape(-1, 3)
        owner = np.repeat(np.arange(len(sizes)), parts)
        place = (band[owner].astype(np.uint64) << np.uint64(40)) + (np.arange(len(owner)) - offset[owner]).astype(np.uint64) * np.uint64(3)
        lacking = (held.sum(axis=1)[:, None] == held).any(axis=1)
        bare |= np.bincount(owner[lacking], minlength=len(sizes)) > spare
        for left_out in range(3):
            kept = held.sum(axis=1) > held[:, left_out]
            sign = hashing.mix(sums.sum(axis=1, dtype=np.uint64) - sums[:, left_out]
                               + hashing.mix(place + np.uint64(left_out + 1)))
            rows.append(owner[kept])
            found.append(sign[kept])
    held = np.flatnonzero(bare[row_of])
    held = held[np.lexsort((spread[held], row_of[held]))]
    owner = row_of[held]
    rank = np.arange(len(held)) - np.searchsorted(owner, owner)
    early = rank <= (100 - bands.percent) * sizes[owner] // 100
    rows.append(owner[early])
    found.append(hashing.mix(spread[held[early]] + np.uint64(1)))
    return np.concatenate(rows), np.concatenate(found)


def signed_sets(texts: pa.Table, words: int, bands: Bands):
    """Ids, elements and starts of all sets, with row and value of every signature.

    Texts are taken a few megabytes at a time, since words and parts need many times their room.
    """
    ids, sizes, found, rows, signs, low = [], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for some, values, starts in read_sets(texts.select(["id", "text"]).to_batches(), words):
        row, sign = signatures(values, starts, bands)
        ids.append(some)
        sizes.append(np.diff(starts))
        found.append(values)
        rows.append(row + low)
        signs.append(sign)
        low += len(some)
    return (pa.chunked_array(ids, texts.schema.field("id").type), np.concatenate(found), np.cumsum(np.concatenate(sizes)),
            np.concatenate(rows), np.concatenate(signs))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                 percent: int = 80, chunk_bytes: int = key_counts.CHUNK_BYTES) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` hundredths.

    Elements are the distinct runs of ``words`` words (split at ASCII white space, A-Z read as
    a-z).  Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to, its own included; one row per input row.  Null and empty texts have no elements
    and link with nothing; shorter texts count as one element.  Ids must be unique.
    Rows without an id link nothing; they get the component of their exact copies, or null.
    An empty table gives an empty table.
    """
    dealt, bins = key_counts.chunked(docs, id_col, text_col, chunk_bytes)
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches):
        for ids, values, starts in read_sets(batches, words):
            prints = [pa.array(fingerprints(values, starts, salt)) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(starts)), *prints], ["id", "n", "p", "q"])

    measured = stored(dealt.select("id", "text").mapInArrow(measure, f"id {kind}, n long, p long, q long"), "set-join")
    largest = measured.agg(F.max("n")).first()[0] or 0
    bands = Bands(percent, largest)
    # the smallest id stands for all equal sets
    first = stored(measured.filter("n > 0 and id is not null").groupBy("n", "p", "q").agg(F.min("id").alias("id")), "set-join")
    chosen = first.select(key_counts.chunk_of("id", bins).alias("chunk"), F.lit(0).alias("pass"), F.lit(0).alias("bin"), F.lit(None).cast("binary").alias("totals"), "id")

    def own_signatures(part: pa.Table, answers: pa.Table):
        chosen_ids = answers["id"].filter(pc.equal(answers["pass"], 0)).combine_chunks()
        return signed_sets(part.filter(pc.is_in(part["id"], value_set=chosen_ids)), words, bands)

    def send(chunk: int, part: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _, counts = key_counts.distinct(own_signatures(part, answers)[-1])
        return key_counts.pack(chunk, _SIGNATURES, keys, np.minimum(counts, 2), bins)

    def candidates(chunk: int, part: pa.Table, answers: pa.Table) -> pa.Table:
        ids, values, starts, rows, signs = own_signatures(part, answers)
        place = key_counts.distinct(signs)[1]
        twice = key_counts.received(answers, _SIGNATURES)[place] >= 2 if len(place) else np.zeros(0, bool)
        rows, signs = rows[twice], signs[twice].view(np.int64)
        order = np.argsort(rows, kind="stable")
        rows, signs = rows[order], signs[order]
        used = np.unique(rows)
        cuts = np.searchsorted(rows, np.append(used, len(starts)))
        return pa.table({
            "id": ids.take(pa.array(used, pa.int64())), "n": pa.array(np.diff(starts)[used]),
            "signs": pa.array([signs[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64())),
            "elements": pa.array([values[starts[r]:starts[r + 1]].tobytes() for r in used], pa.binary())})

    totals = key_counts.totals_of(key_counts.answer(dealt, chosen, send, key_counts.SENT))
    answers = totals.withColumn("id", F.lit(None).cast(kind)).unionByName(chosen)
    sets = stored(key_counts.answer(dealt, answers, candidates, f"id {kind}, n long, signs array<long>, elements binary"), "set-join")

    spokes = stored(led(sets.select("id", F.explode("signs").alias("key"))), "set-join")
    groups = first.join(connect(spokes, sets, percent), "id", "left").select("n", "p", "q", F.coalesce("component", "id").alias("c"))
    joined = measured.join(groups, ["n", "p", "q"], "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                         F.coalesce("c", "id").alias("component_id"))
