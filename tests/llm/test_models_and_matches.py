"""Learned and approximate operators: held-out accuracy, planted matches, hand-worked cases."""

from __future__ import annotations

import numpy as np
import pytest

from scoreline.llm import decontamination, toxicity, url_filter
from scoreline.llm.components import components


def _prose(random, n: int) -> list[str]:
    return [str(w) for w in random.choice([f"{a}{b}{c}" for a in "bdfgl" for b in "aeiou" for c in ("n", "r", "st")], n)]


def test_toxicity_finds_held_out_and_misspelled_terms(spark):
    """All texts are invented; the insults are the harmless words 'grumblefoot' and 'snarkit'."""
    random = np.random.default_rng(1)
    docs, labels = [], []
    for i in range(400):
        words = _prose(random, 60)
        if i % 4 == 0:
            for k in random.integers(0, 60, 3):
                words[k] = ["grumblefoot", "snarkit"][k % 2]
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0) if i % 50 else None))
    docs += [(1000, " ".join(_prose(random, 30)) + " you grumblefot, what a snarkkit and grumblefooot"),
             (1001, None), (1002, ""), (1003, " ".join(_prose(random, 80)))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(table, marked.filter("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in model.add_score(table).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert scores[1000] > scores[1003] and max(scores[1001], scores[1002], scores[1003]) < 0.3


def test_rare_terms_are_learned_from_many_labels(spark):
    """All texts are invented; 'snarkit' is in 30 of 2000 toxic texts, 'grumblefoot' in the others."""
    rows = [(i, f"plain words number{i} " + ("" if i % 2 else "snarkit" if i < 60 else "grumblefoot"), 1 - i % 2)
            for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    lexicon = toxicity.Lexicon(model.terms)
    assert lexicon.edits("snarkit") == lexicon.edits("grumblefoot") == 0 and lexicon.edits("plain") == 9


def test_quoted_terms_weigh_less():
    matcher = toxicity.Matcher([toxicity.Term("snarkit", False)], frozenset())
    plain, quoted, reported = ("he is a snarkit today", 'he wrote "a snarkit" there', "she said snarkit")
    assert 0 < matcher.features(quoted)[0] == matcher.features(reported)[0] < matcher.features(plain)[0]


@pytest.mark.parametrize("word,edits", [
    ("snarkit", 0), ("snarkt", 1), ("snarkitt", 1), ("snxrkit", 1), ("snrkt", 9), ("narkit", 9), ("snarkits", 1),
    ("grumbles", 0), ("grumbleyfoot", 0), ("grxmbles", 1), ("", 9)])
def test_lexicon_counts_edits(word, edits):
    lexicon = toxicity.Lexicon([toxicity.Term("snarkit", False), toxicity.Term("grumble", True)])
    assert lexicon.edits(word) == edits


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r["score"] < 0.3 for r in model.add_score(docs).collect())


def test_edited_benchmark_passages_are_found(spark):
    random = np.random.default_rng(4)
    items = [(i, " ".join(_prose(random, int(n)))) for i, n in enumerate(random.integers(15, 60, 40))]
    docs, truth = [], {}
    for k in range(200):
        item, text = items[k % 40]
        words = text.split()
        for at in sorted(random.integers(0, len(words), int(len(words) * 0.05 * (k % 5))), reverse=True):
            at, kind = min(at, len(words) - 1), random.integers(3)
            words[at:at + 1] = [[], ["xyz"], [words[at], "xyz"]][kind]  # drop, replace or insert
        docs.append((k, " ".join([*_prose(random, k), *words, *_prose(random, 30)]).upper()))
        truth[k] = item
    docs += [(1000 + k, " ".join(_prose(random, 200))) for k in range(50)] + [(2000, None), (2001, "")]
    items += [(900, None), (901, " ")]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert pairs <= set(truth.items())
    assert len(pairs) >= 0.97 * len(truth)
    assert all(r["edits"] == 0 and r["first_word"] == r["doc_id"] for r in found if r["doc_id"] % 5 == 0)


def test_passages_are_found_wherever_their_edits_are(spark):
    """Items and documents are made up; a fifth of the item's words is replaced or missing in one place."""
    random = np.random.default_rng(6)
    items = [(i, " ".join(_prose(random, n))) for i, n in enumerate([20, 40, 60, 100, 300] * 4)]
    docs = []
    for i, text in items:
        words = text.split()
        k = len(words) // 5
        for at in (0, (len(words) - k) // 2, len(words) - k):
            for new in ([], ["xyz"] * k):
                docs.append((i, " ".join([*_prose(random, 25), *words[:at], *new, *words[at + k:], *_prose(random, 25)])))
    table = spark.createDataFrame([(100 * k + i, t) for k, (i, t) in enumerate(docs)], "doc_id long, text string")
    found = decontamination.find_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r["doc_id"] % 100 == r["item_id"] for r in found)
    assert len(found) >= 0.98 * len(docs)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(docs, items).collect() == []
    assert decontamination.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_url_rules_and_models(spark):
    random = np.random.default_rng(3)
    hosts = [f"{''.join(_prose(random, 2))}.example.net" for _ in range(60)]
    urls = [f"https://{h}/en/{i}" for i, h in enumerate(hosts * 5)] + [f"http://casino-{i % 7}.example.net/{i}" for i in range(60)]
    odd = ["https://WWW.Example.ORG/es/1?q=1", "https://example.org/en/12", "https://a.org/x#y", "http://kaszino-casimo.net/1",
           None, "no scheme", "https://x.com/fr/", "https://x.com", "https://notexample.org.uk/es/", "https://net?x/y"]
    pages = spark.createDataFrame(list(enumerate(odd + urls)), "page_id long, url string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/")]
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(odd + urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(odd))] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("a.org", "/x", "org/"), ("kaszino-casimo.net", "/1", None), ("", "", None), ("", "", None),
        ("x.com", "/fr/", "com/fr/"), ("x.com", "", None), ("notexample.org.uk", "/es/", None), ("net", "", None)]
    assert [got[i]["verdict"] for i in (0, 1, 2, 4, 5, 6)] == ["block", "block", "allow", "allow", "allow", "allow"]
    blocked = [got[i + len(odd)]["verdict"] == "block" for i in range(len(urls))]
    assert sum(blocked[:300]) <= 3 and sum(blocked[300:]) >= 57


def test_url_models_learn_from_every_url(spark):
    """Made-up hosts: a later site has as much weight in the model as the first thousands."""
    counted = lambda n: url_filter.learn(spark.range(n).selectExpr("concat('http://h', id, '.example.net/a') url"))[0]._totals.max()
    assert counted(20_000) > 3 * counted(5_000)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, k) for k in range(101, 160)] + [(101, 100), (200, 200), (None, 3)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(path[::-1] + star, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[k] == 100 for k in range(101, 160))
    assert not {200, 3000} & got.keys()
