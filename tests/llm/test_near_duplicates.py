"""Near-duplicate groups against all pairs in plain Python."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreline.llm import set_join
from scoreline.llm.components import stored
from scoreline.llm.linked_sets import connect, led, with_maps, with_near
from scoreline.llm.minhash import Signatures
from scoreline.llm.near_duplicates import group_near_duplicates
from scoreline.llm.shingles import shingle_sets

SCHEMA = "n string, doc_id long, text string, key string"  # the first and last clash on purpose


def _components(ids, linked) -> dict:
    low = {i: i for i in ids}
    for a, b in linked:
        new, old = sorted((low[a], low[b]))
        low = {i: new if c == old else c for i, c in low.items()}
    return low


def _similar_pairs(sets: dict, percent: int):
    for a, b in combinations([i for i, s in sets.items() if s], 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            yield a, b


def _texts() -> dict[int, str | None]:
    """Made up for the test: a hundred copies of one text with a few words changed, exact copies, short texts."""
    random = np.random.default_rng(2)
    prose = lambda n: [f"w{i}" for i in random.integers(0, 500, n)]
    base, texts = prose(120), []
    for _ in range(100):
        copy = list(base)
        for place in random.integers(0, 120, random.integers(1, 9)):
            copy[place] = f"new{random.integers(1000)}"
        texts.append(" ".join(copy))
    texts += [texts[3]] * 30 + [texts[4].upper()] + [" ".join(prose(n)) for n in (5, 80, 300, 4000)]
    return dict(enumerate([*texts, "a b c d e f g", "a b c d e f g h", "one", "ONE", "one two", "", None, " \t", "one two"]))


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, words, percent):
    texts, sets = _texts(), {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k:k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    groups = _components(sets, _similar_pairs(sets, percent))
    docs = spark.createDataFrame([("x", i, t, "y") for i, t in texts.items()], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(s), groups[i], groups[i] == i) for i, s in sets.items()}


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    text = "the same few words in every row"
    docs = spark.createDataFrame([("x", 5, text, ""), ("x", 5, text, ""), ("x", None, text, ""), ("x", None, "other", "")], SCHEMA)
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in group_near_duplicates(docs).collect()), key=str)
    assert got == [(5, 5, True), (5, 5, True), (None, 5, False), (None, None, False)]
    assert group_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block_elements", [300, 1 << 18])
def test_blocks_lose_no_link(spark, block_elements):
    """Sets just above and below the threshold that all share one key."""
    random = np.random.default_rng(4)
    base = random.choice(1 << 40, 60, replace=False)
    sets = {i: set(base[random.random(60) < 0.95].tolist()) | {int(x) for x in random.choice(1 << 40, random.integers(1, 5))} for i in range(60)}
    rows = [(i, len(s), np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    table = spark.createDataFrame(rows, "id long, n long, elements binary")
    spokes = stored(led(table.select("id", F.lit(1).alias("key"))), "test")
    for percent in (80, 88, 97):
        want = _components(sets, _similar_pairs(sets, percent))
        got = {r.id: r.component for r in connect(spokes, table, percent, block_elements).collect()}
        assert {i: got.get(i, i) for i in sets} == want


def test_only_sets_with_a_near_one_are_sent_whole(spark):
    """Forty unrelated sets in one block, and one that differs from the first in a single element."""
    random = np.random.default_rng(5)
    sets = [np.sort(random.choice(1 << 40, 50, replace=False)).astype(np.uint64) for _ in range(40)]
    sets.append(np.sort(np.append(sets[0][1:], np.uint64(7))))
    table = spark.createDataFrame([(i, len(s), s.tobytes()) for i, s in enumerate(sets)], "id long, n long, elements binary")
    placed = table.select("id", F.col("id").alias("part"), "n", (F.col("id") >= 20).alias("is_left"), F.lit(1).cast("long").alias("block"))
    assert sorted(r.id for r in with_near(placed, with_maps(table), 80).collect()) == [0, 40]


def test_signatures_within_their_distance_share_a_key(spark):
    random = np.random.default_rng(6)
    signatures = Signatures(85)
    one = random.integers(0, 1 << 16, signatures.length).astype(np.uint16)
    rows = [(0, one.tobytes())]
    for i in range(1, 60):
        other = one.copy()
        other[random.choice(signatures.length, signatures.distance, replace=False)] += np.uint16(1)
        rows.append((i, other.tobytes()))
    keys = {r.id: set(r.k) for r in spark.createDataFrame(rows, "id int, s binary").select("id", signatures.keys(F.col("s")).alias("k")).collect()}
    assert all(len(keys[i]) == signatures.length and keys[i] & keys[0] for i in keys)


def test_signatures_are_made_from_a_few_megabytes_of_text_at_a_time(monkeypatch):
    rng, bands = np.random.default_rng(5), set_join.Bands(80, 4000)
    texts = [" ".join(map(str, rng.integers(0, 10 ** 6, n))) for n in rng.integers(0, 4000, 500)]  # made-up words
    table = pa.table({"id": pa.array(range(500), pa.int64()), "text": texts})
    values, starts = shingle_sets(table["text"], 5)
    whole, seen = set_join.signatures(values, starts, bands), []

    def watched(values, starts, bands, sign=set_join.signatures):
        seen.append(len(values))
        return sign(values, starts, bands)

    monkeypatch.setattr(set_join, "signatures", watched)
    ids, found, begins, rows, signs = set_join.signed_sets(table, 5, bands)
    assert max(seen) < len(values) / 2
    assert ids.to_pylist() == list(range(500)) and (found == values).all() and (begins == starts).all()
    assert sorted(zip(rows.tolist(), signs.tolist())) == sorted(zip(*(x.tolist() for x in whole)))
