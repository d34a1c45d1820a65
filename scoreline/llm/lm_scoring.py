"""Language-model scores of documents against the rest of the corpus, by stupid backoff.

N-gram counts form one table per order, partitioned by hash (:mod:`.key_counts`).  Each
document's n-grams are joined with it, less the document's own counts, so a text is judged by
what other texts say, and the scores are summed per document.  An n-gram can only be known if
both of its shorter parts are; the others are never sent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreline.llm import hashing, key_counts


def key_mask(corpus_bytes: int) -> np.uint64:
    """Bits of a fingerprint that n-grams are counted by, in whole bytes.

    They grow with the corpus, so that less than one n-gram in 65,000 shares its key with any
    other at every size.
    """
    bits = min(64, 8 * math.ceil((math.log2(max(corpus_bytes, 2)) + 16) / 8))
    return np.uint64((1 << 64) - (1 << (64 - bits)))


class _Grams:
    """How often other documents hold the n-grams of one chunk."""

    def __init__(self, part: pa.Table, answers: pa.Table | None, mask: np.uint64):
        self.mask = mask
        self.words = hashing.words(part["text"])
        self.answers = answers
        self.known = np.ones(len(self.words.doc), bool)  # by first word: worth asking for

    def keys(self, n: int):
        """First words, sorted distinct keys, each one's place and count, for order ``n``."""
        first, prints = self.words.windows(n)
        if n > 1:
            asked = self.known[first] & self.known[first + 1]
            first, prints = first[asked], prints[asked]
        prints = prints & self.mask
        weights = np.ones(len(prints) + (n == 1), np.int64)
        if n == 1:  # key 0 carries the number of words
            prints, weights[-1] = np.append(np.maximum(prints, np.uint64(1)), np.uint64(0)), len(first)
        return first, *key_counts.distinct(prints, weights)

    def others(self, n: int) -> tuple[np.ndarray, int]:
        """Counts of order ``n`` outside the n-gram's own document, by first word; key 0's total."""
        first, keys, place, _ = self.keys(n)
        totals = key_counts.received(self.answers, n).astype(np.int64)
        own = place[:len(first)]
        _, pair, mine = key_counts.distinct((self.words.doc[first] * len(keys) + own).astype(np.uint64))
        counts = np.zeros(len(self.words.doc), np.int64)
        counts[first] = totals[own] - mine[pair]
        self.known = counts > 0
        return counts, int(totals[0]) if n == 1 else 0


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3,
                   backoff: float = 0.4, chunk_bytes: int = key_counts.CHUNK_BYTES) -> DataFrame:
    """Sum and mean of the log scores of every word of every text.

    A word scores the share of its longest known context, among all other documents, that it
    continues, times ``backoff`` for every order given up; a word that no other document holds
    counts as if it occurred once.  Returns ``id_col``, ``n_words``, ``n_unknown`` (words in no
    other document), ``log_score`` and ``mean_log_score`` (null without words), one row per
    input row.  Words are compared as written.  Copies of a text vouch for each other.  Null
    text counts as empty; ids only carry rows through; an empty table gives an empty table.
    """
    dealt, bins = key_counts.chunked(docs, id_col, text_col, chunk_bytes)
    mask = key_mask(bins * chunk_bytes)
    id_type = docs.schema[id_col].dataType.simpleString()

    def ask(n: int):
        def make(chunk: int, part: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            grams = _Grams(part, answers, mask)
            for shorter in range(1, n):
                grams.others(shorter)
            _, keys, _, counts = grams.keys(n)
            return key_counts.pack(chunk, n, keys, counts, bins)
        return make

    def score(chunk: int, part: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Grams(part, answers, mask)
        doc = grams.words.doc
        counts, total = grams.others(1)
        lengths = grams.words.counts()
        rest = np.maximum(total - lengths, 1)[doc]
        before = np.arange(len(doc)) - np.searchsorted(doc, doc)  # words before it in its text
        depth = np.minimum(before, order - 1)
        unknown = counts == 0
        logs = np.log(np.maximum(counts, 1) / rest) + depth * np.log(backoff)
        for n in range(2, order + 1):
            shorter, (counts, _) = counts, grams.others(n)
            first = np.flatnonzero(counts)
            last = first + n - 1
            logs[last] = np.log(counts[first] / shorter[first]) + (depth[last] - n + 1) * np.log(backoff)
        sums = np.bincount(doc, logs, minlength=len(lengths))
        means = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table({id_col: part["id"], "n_words": lengths, "log_score": sums, "mean_log_score": means,
                         "n_unknown": np.bincount(doc[unknown], minlength=len(lengths))})

    totals = key_counts.totals_of(key_counts.send(dealt, ask(1)))
    for n in range(2, order + 1):
        sent = key_counts.answer(dealt, totals, ask(n), key_counts.SENT)
        totals = totals.unionByName(key_counts.totals_of(sent))
    return key_counts.answer(dealt, totals, score, f"`{id_col}` {id_type}, n_words long, log_score double, "
                                                   "mean_log_score double, n_unknown long")
