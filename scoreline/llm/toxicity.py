"""Toxicity scores from a learned lexicon, matched with Levenshtein automata.

Terms are word stems that labelled toxic texts use and clean ones do not.  They form a trie.
Walking a word through the trie while allowing a bounded number of edits is the intersection
of the word's Levenshtein automaton with the lexicon; its state sets are made into a
deterministic automaton as they are met, so a word costs one lookup per letter and most words
leave after two or three.  A match counts by its context: in quotation marks or after a word
that reports speech it weighs less.  A logistic model turns the weighted matches into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.components import stored
from scoreline.session import ship_package

_WORD = re.compile(r"\w+")
_OPENING, _CLOSING = "\"“„«‘‹", "\"”“»’›"
#: Words that announce reported speech or talk about a word, in English, German, French and Spanish.
REPORTING = frozenset("said says called calls word term quote quoted quotes wrote sagte nannte wort zitat "
                      "schrieb dit mot terme citation dijo palabra término cita escribió".split())
FEATURES = 2
EDIT_WEIGHT, QUOTED_WEIGHT = 0.6, 0.2  # of a match, for every edit and for standing in a quotation


@dataclass(frozen=True)
class Term:
    """A stem; ``open`` stems may be followed by any ending."""

    stem: str
    open: bool

    @property
    def edits(self) -> int:
        return 0 if len(self.stem) < 5 else 1 if len(self.stem) < 9 else 2


class Lexicon:
    """Finds the term that a word spells, within the term's number of edits."""

    def __init__(self, terms: list[Term]):
        self._next: list[dict[str, int]] = [{}]
        self._term: list[Term | None] = [None]
        self._slack = [0]  # most edits that a term below the node allows
        for term in terms:
            node = 0
            for letter in term.stem:
                self._slack[node] = max(self._slack[node], term.edits)
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._term.append(None)
                    self._slack.append(0)
                node = self._next[node][letter]
            self._slack[node] = max(self._slack[node], term.edits)
            self._term[node] = term
        self._states: dict[tuple, int] = {}
        self._sets: list[tuple] = []
        self._steps: list[dict[str, int]] = []
        self._found: list[tuple[int, int]] = []  # fewest edits of an open and of any term; 9 for none
        self._dead = self._state({})
        self._start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a set of trie nodes, each with the fewest edits that lead there."""
        todo = list(nodes.items())
        while todo:  # letters of the term that the word leaves out
            node, edits = todo.pop()
            if node and edits < self._slack[node]:
                for child in self._next[node].values():
                    if edits + 1 < nodes.get(child, 9) and edits < self._slack[child]:
                        nodes[child] = edits + 1
                        todo.append((child, edits + 1))
        key = tuple(sorted(nodes.items()))
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._steps.append({})
            ends = [(self._term[n], e) for n, e in key if self._term[n] and e <= self._term[n].edits]
            self._found.append((min((e for t, e in ends if t.open), default=9), min((e for _, e in ends), default=9)))
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        out: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._slack[node] and edits < out.get(node, 9):
                out[node] = edits

        for node, edits in self._sets[state]:
            if node:  # the first letter must be right
                reach(node, edits + 1)
            for own, child in self._next[node].items():
                if own == letter or node:
                    reach(child, edits + (own != letter))
        self._steps[state][letter] = found = self._state(out)
        return found

    def edits(self, word: str) -> int:
        """Fewest edits between a term and the lower-case word, 9 if no term fits."""
        state, best = self._start, 9
        for letter in word:
            following = self._steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state == self._dead:
                return best
            best = min(best, self._found[state][0])
        return min(best, self._found[state][1])


class Matcher:
    """Finds the terms in a text and weighs them by spelling and context."""

    def __init__(self, terms: list[Term], clean: frozenset[str]):
        self._lexicon, self._clean = Lexicon(terms), clean
        self._seen: dict[str, tuple] = {}

    def _matches(self, chunk: str) -> tuple:
        found = [(w, self._lexicon.edits(w)) for w in _WORD.findall(chunk)]
        return tuple((w, e) for w, e in found if e < 9 and w not in self._clean)

    def matches(self, text: str) -> tuple[int, dict[str, int]]:
        """Number of words of a lower-case text, and the matched words with their edits."""
        if len(self._seen) > 120_000:
            self._seen.clear()
        chunks, seen, found = text.split(), self._seen, {}
        for chunk in set(chunks):
            match = seen.get(chunk)
            if match is None:
                match = seen[chunk] = self._matches(chunk)
            if match:
                found.update(match)
        return len(chunks), found

    def features(self, text: str | None) -> list[float]:
        """Logarithms of the weighted matches, and of the matches per hundred words."""
        text = (text or "").lower()
        n, found = self.matches(text)
        total = 0.0
        for word, edits in found.items():
            for m in re.finditer(rf"(?<!\w){re.escape(word)}(?!\w)", text):
                total += EDIT_WEIGHT ** edits * (QUOTED_WEIGHT if _is_quoted(text, m.start(), m.end()) else 1.0)
        return [math.log1p(total), math.log1p(100 * total / max(n, 1))]


@lru_cache(maxsize=1)
def _matcher(terms: tuple[Term, ...], clean: frozenset[str]) -> Matcher:
    """The worker's matcher for a lexicon; kept between tasks with the words it has seen."""
    return Matcher(list(terms), clean)


def _is_quoted(text: str, start: int, end: int, reach: int = 80) -> bool:
    """Whether a match stands in quotation marks on its line, or right after a reporting word."""
    before = text[max(0, start - reach):start].rpartition("\n")[2]
    after = text[end:end + reach].partition("\n")[0]
    opened = max(map(before.rfind, _OPENING))
    if opened >= 0 and before.count('"') % 2 == (before[opened] == '"') and any(c in after for c in _CLOSING):
        return before[opened] == '"' or not any(c in before[opened + 1:] for c in _CLOSING)
    return bool(REPORTING.intersection(_WORD.findall(before)[-3:]))


def _stems(labelled: DataFrame, least: int, chance: float, ratio: float) -> list[Term]:
    """Stems that at least ``least`` toxic texts hold, ``ratio`` times as often as clean ones.

    A word that has nothing to do with toxicity is in so many toxic texts with a probability of
    at most ``chance`` (Chernoff's bound of the binomial tail), however rare it is.
    """

    def count(batches):
        for batch in batches:
            sums: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                stems = {"": 1}
                for word in set(_WORD.findall((text or "").lower())):
                    stems.update((word[:k], 1) for k in range(3, min(len(word), 12) + 1))
                    stems[word + "$"] = 1
                sums[toxic].update(stems)
            keys = list(sums[0] | sums[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), *(pa.array([sums[t][k] for k in keys], pa.int64()) for t in (0, 1))],
                ["stem", "clean", "toxic"])

    counts = (labelled.select("text", "toxic").mapInArrow(count, "stem string, clean long, toxic long")
              .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counts = stored(counts.filter(F.col("toxic") >= least), "toxicity")
    total = counts.filter("stem = ''").first()
    if total is None:
        return []
    odds = ratio * total["toxic"] / max(total["clean"], 1)
    expected = (total["toxic"] + 0.5) / (total["toxic"] + total["clean"] + 1)  # toxic share of a neutral word's texts
    toxic, clean = F.col("toxic"), F.col("clean")
    evidence = toxic * F.log(toxic / (toxic + clean) / expected) + F.when(
        clean > 0, clean * F.log(clean / (toxic + clean) / (1 - expected))).otherwise(0.0)
    kept = counts.filter((F.col("stem") != "") & (toxic >= odds * (clean + 0.5)) & (evidence >= -math.log(chance)))
    rows = {r["stem"]: r["toxic"] for r in kept.orderBy("stem").collect()}
    longer_by_one = defaultdict(list)
    for stem in rows:
        longer_by_one[stem[:-1]].append(stem)
    terms = set()
    for stem in rows:
        if stem[:-1] in rows or stem.endswith("$"):
            continue  # a shorter stem covers it
        while True:  # lengthen it while nearly all its texts still hold the longer form
            longer = [s for s in longer_by_one[stem] if rows[s] >= 0.9 * rows[stem]]
            if not longer:
                break
            if longer[0].endswith("$"):
                break
            stem = longer[0]
        terms.add(Term(stem, rows.get(stem + "$", 0) < 0.9 * rows[stem]))
    terms |= {Term(s[:-1], False) for s in rows if s.endswith("$") and not any(s[:k] in rows for k in range(3, len(s)))}
    return sorted(terms, key=lambda t: t.stem)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (the last one is the constant) of a ridge logistic regression, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    terms: list[Term]
    clean: frozenset[str]
    weights: np.ndarray

    def add_score(self, docs: DataFrame, text_col: str = "text", name: str = "score") -> DataFrame:
        """The rows with a new column ``name``: 0 to 1, likelier toxic when higher.

        Null and empty texts have no match and get the score of such texts.
        """
        spark = docs.sparkSession
        ship_package(spark)
        model = spark.sparkContext.broadcast((tuple(self.terms), self.clean, self.weights))

        def score(batches):
            *lexicon, weights = model.value
            matcher = _matcher(*lexicon)
            for batch in batches:
                x = np.array([matcher.features(t) for t in batch[text_col].to_pylist()]).reshape(-1, FEATURES)
                p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
                yield batch.append_column(name, pa.array(p, pa.float64()))

        return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: int = 6000, least: int = 4, chance: float = 1e-6,
          ratio: float = 30.0) -> ToxicityModel:
    """Learns terms, exceptions and weights from documents with a label of 0 or 1.

    At most ``sample`` documents of each label are used, chosen by the hash of their id, so the
    rows that training reads and the model are bounded.  Equal texts count once.  Stems must be
    in more toxic texts than a neutral word would be with a probability of ``chance``.
    Other labels, and labels without a document, are ignored.  Without toxic documents every
    text scores near 0.
    """
    ship_package(docs.sparkSession)
    marked = labels.select(id_col, F.col(label_col).cast("int").alias("toxic")).filter(F.col(id_col).isNotNull())
    parts = [marked.filter(F.col("toxic") == y).orderBy(F.xxhash64(id_col), id_col).limit(sample) for y in (0, 1)]
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(parts[0].unionByName(parts[1])), id_col)
    chosen = stored(rows.select("text", "toxic").dropDuplicates(), "toxicity")
    terms = _stems(chosen, least, chance, ratio)

    def look(batches):
        matcher = Matcher(terms, frozenset())
        for batch in batches:
            words = [[w for w, e in matcher.matches((t or "").lower())[1].items() if e]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string())), batch["toxic"]], ["words", "toxic"])

    near = chosen.mapInArrow(look, "words array<string>, toxic int").select(F.explode("words").alias("word"), "toxic")
    clean = frozenset(r["word"] for r in near.groupBy("word").agg(F.min("toxic").alias("t")).filter("t = 0").collect())

    def measure(batches):
        matcher = Matcher(terms, clean)
        for batch in batches:
            x = [matcher.features(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch["toxic"]], ["x", "toxic"])

    found = chosen.mapInArrow(measure, "x array<double>, toxic int").toPandas()
    if not len(found):
        return ToxicityModel([], frozenset(), np.array([0.0] * FEATURES + [-5.0]))
    x = np.array(found["x"].tolist()).reshape(-1, FEATURES)
    return ToxicityModel(terms, clean, _logistic(x, found["toxic"].to_numpy(float)))
