"""Operators on whole texts against plain Python versions, over small tables with odd rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoreline.llm import key_counts, license_scan, lm_scoring, packing, quality_rules, repeated_passages, set_join, tokens

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "lang string, doc_id long, text string, chunk string, n_words string"  # the last two clash on purpose


def _texts() -> list[str | None]:
    """Made up for the tests: prose-like words, copies, shared passages, odd characters."""
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["the", "Of", "and", "été", "ß", "don't", "1984", "naïve,", "日本"]
    prose = lambda n: " ".join(random.choice(vocabulary, n))
    shared, base = prose(60), prose(200)
    texts = [prose(int(n)) for n in random.integers(1, 300, 25)]
    texts += [base, base, base.upper(), base.replace("w1 ", "zz ", 2), f"{prose(30)}\n{shared}\n{prose(9)}",
              f"{shared} {prose(20)}", " ".join([shared, shared]), "\n".join(["same line here"] * 9) + "\n\n \n"]
    return [*texts, None, "", " \t\n", "x", "two words", "a\x0bb\x1cc\x85d e", "<|endoftext|> tail <|startoftext|>",
            "İstanbul ǅ é ́x 👩‍👩‍👧", "long" * 5000, prose(6000), "Released under the MIT License.\nMIT license mit license"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [("en" if i % 3 else None, i, t, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def _shingles(text: str | None, n: int) -> set:
    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("chunk_bytes", [1 << 23, 3000])
def test_repeated_passages(docs, texts, chunk_bytes):
    size = 35
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + size]) for w in words.values() for j in range(len(w) - size + 1))
    got = _by_id(repeated_passages.remove_repeats(docs, window=size, carry=("lang",), chunk_bytes=chunk_bytes))
    assert got.keys() == texts.keys()
    assert sum(r["n_removed"] for r in got.values()) > 400
    for i, w in words.items():
        gone = {k for j in range(len(w) - size + 1) if seen[tuple(w[j:j + size])] > 1 for k in range(j, j + size)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert WORDS.findall(got[i]["text"]) == [x for k, x in enumerate(w) if k not in gone]
        assert got[i]["lang"] == ("en" if i % 3 else None)
        if not gone:
            assert got[i]["text"] == (texts[i] or "")


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_are_linked_completely(docs, texts, words, percent):
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = _by_id(set_join.link_similar(docs, words=words, percent=percent, chunk_bytes=20_000))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(7, 80), (11, 85), (4, 80), (40, 85)])
def test_similar_sets_always_share_a_signature(size, percent):
    random = np.random.default_rng(8)
    pairs = 3000
    larger = random.integers(1, 1 << 48, (pairs, size + 1), np.uint64)
    values = np.concatenate([np.concatenate([np.sort(x), np.sort(x[1:])]) for x in larger])
    starts = np.concatenate([[0], np.cumsum([size + 1, size] * pairs)])
    rows, signs = set_join.signatures(values, starts, set_join.Bands(percent, 100))
    given = [set() for _ in range(2 * pairs)]
    for row, sign in zip(rows.tolist(), signs.tolist()):
        given[row].add(sign)
    assert all(given[k] & given[k + 1] for k in range(0, 2 * pairs, 2))


def test_a_copy_without_id_leaves_its_group_together(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (3, text), (4, text), (5, f"{text} more"), (None, "some other text"), (None, None)]
    got = set_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"]} == {3: 3, 4: 3, 5: 3}


def test_totals_exceed_32_bits():
    keys = np.array([0, 1 << 40], np.uint64)
    sent = pa.concat_tables([key_counts.pack(chunk, 1, keys, np.array([3_000_000_000, 2]), 1) for chunk in range(3)])
    answers = key_counts._add_up(sent)
    assert key_counts.received(answers.slice(1, 1), 1).tolist() == [9_000_000_000, 6]


def test_backoff_scores(docs, texts):
    words = {i: WORDS.findall(t or "") for i, t in texts.items()}
    grams = lambda w: Counter(tuple(w[j:j + n]) for n in (1, 2, 3) for j in range(len(w) - n + 1))
    own = {i: grams(w) for i, w in words.items()}
    everyone, total = sum(own.values(), Counter()), sum(map(len, words.values()))
    got = _by_id(lm_scoring.backoff_scores(docs, chunk_bytes=20_000))
    for i, w in words.items():
        score = 0.0
        for j in range(len(w)):
            for n in range(min(j, 2) + 1, 0, -1):
                gram = tuple(w[j - n + 1:j + 1])
                held = everyone[gram] - own[i][gram]
                if held or n == 1:
                    rest = everyone[gram[:-1]] - own[i][gram[:-1]] if n > 1 else total - len(w)
                    score += math.log(max(held, 1) / rest) + (min(j, 2) + 1 - n) * math.log(0.4)
                    break
        assert got[i]["log_score"] == pytest.approx(score)
        assert (got[i]["mean_log_score"] is None) == (not w)


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = _by_id(tokens.count_tokens(docs, path, limit=100))
    for i, t in texts.items():
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((t or "").encode()), n, n > 100)


def test_packing_keeps_every_token_and_leaves_no_gap(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rows = Tokenizer.from_file(path), defaultdict(list)
    packed = packing.pack_documents(docs, path, capacity=512).collect()
    for r in packed:
        rows[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for i, t in texts.items():
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert sorted(rows[i]) == [(k, a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512].tobytes()))
                                   for k, a in enumerate(range(0, len(ids), 512))]
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= math.ceil(sum(r["length"] for r in packed) / 512) + 1


def test_quality_counts(docs, texts):
    got = _by_id(quality_rules.judge(docs))
    for i, t in texts.items():
        w = WORDS.findall(t or "")
        seen = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        again = {k for j in range(len(w) - 7) if seen[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        lines = [x for x in (t or "").split("\n") if WORDS.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r["n_symbols"] == sum((t or "").count(c) for c in "#*$%&|<>")
        assert r["base_failed"] == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert not (r["base_failed"] and r["kept"])


def test_license_phrases_and_blocks(spark, docs, texts):
    got = _by_id(license_scan.find_licenses(docs))
    last = got[max(texts)]
    assert (last["n_words"], last["n_base"], last["first_word"], last["last_word"]) == (9, 3, 3, 7)
    assert (last["base_labels"], last["labels"], last["score"]) == ("mit", "mit", 1.0)
    assert got[0]["n_base"] == 0 and got[0]["first_word"] is None and got[0]["labels"] == "" and got[0]["score"] == 0
    notices = [(1, "intro\nLicensed under CC  BY-NC 4.0!\nend"), (2, "licensed under some other terms"),
               (3, "Redistribution and use in source and binary forms, with or without change, are permitted "
                   "provided that these conditions are met"), (4, None)]
    found = _by_id(license_scan.find_licenses(spark.createDataFrame(notices, "doc_id long, text string")))
    assert [found[i]["labels"] for i in (1, 2, 3, 4)] == ["cc-by-nc", "", "bsd", ""]
    assert [b["line"] for b in found[1]["blocks"]] == ["Licensed under CC  BY-NC 4.0!"]


def test_empty_tables(empty):
    folder = os.environ["TOKENIZER_DIR"]
    for df in (repeated_passages.remove_repeats(empty), set_join.link_similar(empty), lm_scoring.backoff_scores(empty),
               quality_rules.judge(empty), license_scan.find_licenses(empty),
               tokens.count_tokens(empty, os.path.join(folder, "byte_bpe_50k.json")),
               packing.pack_documents(empty, os.path.join(folder, "word_bpe_49k.json"))):
        assert df.collect() == []


def test_fillings_use_every_piece_once_and_nearly_fill_sequences():
    random = np.random.default_rng(2)
    histogram = Counter(np.minimum(random.lognormal(6, 1, 20_000).astype(int) + 1, 2048).tolist())
    plan = packing.fillings(histogram, 2048)
    used = Counter()
    for filling, times in plan.items():
        assert sum(length * n for length, n in filling) <= 2048
        for length, n in filling:
            used[length] += n * times
    assert used == histogram
    assert sum(plan.values()) <= 1.002 * sum(k * n for k, n in histogram.items()) / 2048 + 1

