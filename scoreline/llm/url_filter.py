"""URL filter: explicit rules first, then two character language models.

The models are variable-order Markov models with Witten-Bell smoothing, one trained on accepted
and one on rejected URLs.  A URL without a rule is blocked if the rejected model explains it
better, per character, by more than a margin that is calibrated on accepted URLs.

Models and margin come from all URLs.  Spark adds up the counts in a fixed number of cells, so a
model stays small however many URLs there are.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.components import stored
from scoreline.llm.hashing import mix
from scoreline.session import ship_package

#: Words in host names of spam, gambling, adult and tracking sites; their URLs train the rejected model.
REJECTED_WORDS = ("casino", "pills", "spam", "adult", "bets", "porn", "viagra", "ads-", "track", "lottery", "xxx")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ORDER = 5
_CELLS = 1 << 20
_PRIME = np.uint64(0x100000001B3)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


class Rules:
    """Rules such as ``("block", "example.org/es/")``; the longest one that fits decides."""

    def __init__(self, rules: list[tuple[str, str]]):
        self._hosts: dict[str, list] = defaultdict(list)
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self._hosts[host.translate(_LOWER)].append((len(rule), rule, slash + path, verdict))
        for found in self._hosts.values():
            found.sort(reverse=True)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule that decides and its verdict; None without one."""
        best = (0, None, None)
        while host:
            for size, rule, start, verdict in self._hosts.get(host, ()):
                if path.startswith(start):
                    best = max(best, (size, rule, verdict), key=lambda x: x[0])
                    break
            host = host.partition(".")[2]
        return best[1], best[2]


def _contexts(texts: list[str]):
    """For every context length: the text, context cell and gram cell (context and next byte) at each place."""
    data = [b"^" + text.encode("utf-8", "replace") + b"$" for text in texts]
    sizes = np.array([len(d) for d in data])
    chars = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    row = np.repeat(np.arange(len(data)), sizes)
    inside = np.arange(len(chars)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    prints = np.zeros(len(chars), np.uint64)
    for n in range(_ORDER + 1):
        if n:
            prints[n:] = prints[n:] * _PRIME + chars[:-n] + np.uint64(1)
        at = np.flatnonzero(inside >= max(n, 1))
        context = mix(prints[at] * np.uint64(8) + np.uint64(n)) % np.uint64(_CELLS)
        gram = mix(context * np.uint64(256) + chars[at] + np.uint64(1)) % np.uint64(_CELLS)
        yield n, at, row, context.astype(np.int64), gram.astype(np.int64)


class CharModel:
    """Smoothed model of the next byte that uses the longest context it has seen, up to five bytes."""

    def __init__(self, grams: DataFrame):
        """``grams`` has the number ``n`` of places for every ``context`` and ``gram`` cell."""
        self._totals, self._kinds, self._follow = (np.zeros(_CELLS, np.float32) for _ in range(3))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
        cells = contexts["context"].to_numpy()
        self._totals[cells], self._kinds[cells] = contexts["n"].to_numpy(), contexts["kinds"].to_numpy()
        follow = grams.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        self._follow[follow["gram"].to_numpy()] = follow["n"].to_numpy()

    def log_scores(self, texts: list[str]) -> np.ndarray:
        """Natural log probability of each text, per byte."""
        if not texts:
            return np.zeros(0)
        for n, at, row, context, gram in _contexts(texts):
            if not n:
                p, known = np.full(len(row), 1 / 256), np.ones(len(row), bool)
                places = at
            total, kinds = self._totals[context].astype(float), self._kinds[context]
            known[at] &= total > (n > 1)
            better = (np.minimum(self._follow[gram], total) + kinds * p[at]) / np.maximum(total + kinds, 1)
            p[at] = np.where(known[at], better, p[at])
        return np.bincount(row[places], np.log(p[places]), len(texts)) / np.bincount(row[places], minlength=len(texts))


def _count_grams(batches):
    for batch in batches:
        sites, rejected = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)
        if not sites:
            continue
        found = [((rejected[row[at]] * _CELLS + context) * _CELLS + gram) for _, at, row, context, gram in _contexts(sites)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys // _CELLS**2 == 1), pa.array(keys // _CELLS % _CELLS), pa.array(keys % _CELLS),
                                          pa.array(counts)], ["rejected", "context", "gram", "n"])


def learn(pages: DataFrame, url_col: str = "url", rejected_words: tuple[str, ...] = REJECTED_WORDS,
          false_blocks: float = 0.001) -> tuple[CharModel, CharModel, float]:
    """Both models and the margin, from all distinct hosts and paths.

    A URL counts as rejected if its host holds one of ``rejected_words``.  One accepted URL in
    four is kept out of training; the margin is the smallest, in thousandths, that blocks at most
    ``false_blocks`` of them.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1))
    path = F.regexp_extract(url_col, r"://[^/?#]*([^?#]*)", 1)
    urls = pages.select(F.concat(host, path).alias("site"),
                        F.exists(F.array(*map(F.lit, rejected_words)), lambda w: F.contains(host, w)).alias("rejected"))
    urls = stored(urls.filter(F.length("site") > 0).distinct(), "url-filter")
    kept_out = ~F.col("rejected") & (F.pmod(F.xxhash64("site"), F.lit(4)) == 0)
    grams = urls.filter(~kept_out).mapInArrow(_count_grams, "rejected boolean, context long, gram long, n long")
    grams = stored(grams.groupBy("rejected", "context", "gram").agg(F.sum("n").alias("n")), "url-filter")
    accepted, rejected = CharModel(grams.filter("not rejected")), CharModel(grams.filter("rejected"))
    models = pages.sparkSession.sparkContext.broadcast((accepted, rejected))

    def compare(batches):
        good, bad = models.value
        for batch in batches:
            sites = batch.column(0).to_pylist()
            apart = np.ceil(1000 * (bad.log_scores(sites) - good.log_scores(sites))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(apart)], ["apart"])

    counts = urls.filter(kept_out).select("site").mapInArrow(compare, "apart long").groupBy("apart").count().collect()
    allowed, margin = int(false_blocks * sum(r["count"] for r in counts)), math.inf
    if counts and not grams.filter("rejected").isEmpty():
        for r in sorted(counts, reverse=True):
            margin = max(r["apart"], 0) / 1000
            allowed -= r["count"]
            if allowed < 0:
                break
    return accepted, rejected, margin


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               **learning) -> DataFrame:
    """Host, path, deciding rule and verdict (``allow`` or ``block``) of every URL.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    ``margin`` is how much better, per character, the rejected model explains the URL, less the
    calibrated margin; URLs without a rule are blocked above 0.  Null URLs and URLs without
    ``://`` have an empty host and path, no rule and are allowed.  One row per input row;
    ids only carry rows through.
    """
    spark = pages.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast((Rules(rules), *learn(pages, url_col, **learning)))

    def judge(batches):
        book, accepted, rejected, margin = model.value
        for batch in batches:
            rows, parts = [], [split_url(url) for url in batch.column(1).to_pylist()]
            sites = [host + path for host, path in parts]
            scores = (rejected.log_scores(sites) - accepted.log_scores(sites) - margin).tolist()
            for (host, path), score in zip(parts, scores):
                rule, verdict = book.find(host, path)
                over = score if host and margin < math.inf else None
                rows.append((host, path, rule, verdict or ("block" if (over or 0) > 0 else "allow"), over))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.string()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)],
                                             [id_col, "host", "path", "rule", "verdict", "margin"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col).mapInArrow(
        judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string, margin double")
