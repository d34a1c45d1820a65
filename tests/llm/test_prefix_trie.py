"""The trie of shared conversation beginnings against plain Python; balanced parentheses against a stack."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from scoreline.llm.parentheses import Parentheses
from scoreline.llm.prefix_trie import prefix_trie

SCHEMA = "note string, conv_id long, turn int, role string, text string, depth string"  # the last one clashes on purpose


def _conversations() -> dict[int, list[tuple]]:
    """Made-up chats with few different turns, one of them copied 150 times, one long."""
    random = np.random.default_rng(3)
    roles, texts = ["user", "assistant", None], ["hi", "yé", None, ""]
    made = {c: [(roles[random.integers(3)], texts[random.integers(4)]) for _ in range(random.integers(0, 7))] for c in range(250)}
    return made | {c: made[7] or [("user", "hi")] for c in range(250, 400)} | {400: [("user", f"{i}") for i in range(300)]}


def _expected(told):
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(told):
        turns = tuple((r or "", t or "") for r, t in told[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += k not in children
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
    return {(m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
             hashlib.sha256(",".join(map(str, ends.get(k, []))).encode()).hexdigest()) for k, m in members.items()}


@pytest.mark.parametrize("shard_turns", [40, 1 << 19])
def test_trie_equals_plain_python(spark, shard_turns):
    told = _conversations()
    rows = [("x", c, i or None, r, t, "y") for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, ("x", None, 1, "user", "left out", "y")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, shard_turns=shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(told)


def test_no_conversations_give_no_nodes_and_repeated_rows_are_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([("x", 1, 1, "user", "hi", None)] * 3, SCHEMA)
    assert sorted(r.depth for r in prefix_trie(rows).collect()) == [0, 1, 2, 3]


@pytest.mark.parametrize("nodes", [1, 2, 17, 3000])
def test_matching_parentheses(nodes):
    random = np.random.default_rng(nodes)
    opening, open_now, left = [], 0, nodes
    while left or open_now:
        enter = left and (not open_now or open_now < 2 and left > 1 or random.random() < 0.6)
        opening.append(bool(enter))
        open_now += 1 if enter else -1
        left -= bool(enter)
    stack, closes, leaves = [], {}, {}
    for place, enter in enumerate(opening):
        if enter:
            stack.append(place)
        else:
            closes[stack.pop()] = place
    tree = Parentheses(np.array(opening))
    assert tree.closes.tolist() == [closes[p] for p in tree.opens]
    assert tree.sizes().tolist() == [(closes[p] - p + 1) // 2 for p in tree.opens]
    leaves = [sum(closes[q] == q + 1 for q in tree.opens if p <= q < closes[p]) for p in tree.opens]
    assert tree.leaves().tolist() == leaves
