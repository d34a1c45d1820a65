"""Links between the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so each has an incidence matrix of tokens and bytes.  The
product of one with the other's transpose holds, for every pair of tokens, the bytes they share:
these are the links.  Where tokens of both end at the same byte, they cut the text into groups;
the product of the two token-group matrices holds all pairs of tokens in one group.

Neither tokenizer merges across a space that follows a visible ASCII character.  Texts are cut
there into segments, and each distinct segment of a chunk of documents is encoded and multiplied
once; a document-segment matrix times a segment-link matrix gives the links of every document.  How
many documents of the corpus link a pair of token ids is summed up in Spark from one row per chunk
and pair; every chunk then gets the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm import hashing
from scoreline.llm.components import stored
from scoreline.llm.sparse import Rows
from scoreline.llm.tokens import byte_characters
from scoreline.session import ship_package

CHUNK_BYTES = 8 << 20
ALIGNED_AT_ONCE = 20_000  # distinct segments, which bounds the size of the matrices
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTED_AT_ONCE = 200_000  # segments of documents whose links are counted together
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


class ByteTokens:
    """A byte-level tokenizer, from its JSON definition; special strings are plain text."""

    def __init__(self, definition: str):
        known = json.loads(definition)
        special = {t["content"] for t in known.get("added_tokens", [])}
        back = {shown: byte for byte, shown in byte_characters().items()}
        ranks = {bytes(back[c] for c in entry): i for entry, i in known["model"]["vocab"].items() if entry not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelling = [b""] * (max(ranks.values()) + 1)
        for spelling, i in ranks.items():
            self.spelling[i] = spelling
        self.sizes = np.array([len(x) for x in self.spelling])

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the segment of each."""
        # white space at an end would merge with the next segment, so such segments stand alone
        alone = [i for i, s in enumerate(segments) if not "!" <= s[-1] <= "~"]
        cuts = [0, *(c for i in alone for c in (i, i + 1)), len(segments)]
        ids = [self._encoding.encode_to_numpy("".join(segments[x:y])) for x, y in zip(cuts, cuts[1:]) if x < y]
        ids = np.concatenate(ids or [np.zeros(0)]).astype(np.int64)
        ends = np.cumsum([len(s.encode()) for s in segments])
        return ids, np.searchsorted(ends, np.cumsum(self.sizes[ids]))


class PieceTokens:
    """A sentencepiece model that puts a space before every text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        self.spelling = [bytes([int(self._model.id_to_piece(i)[3:5], 16)]) if self._model.is_byte(i)
                         else self._model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.sizes = np.array([len(x) for x in self.spelling])

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the segment of each."""
        alone = [self._model.piece_to_id("▁")]  # the library gives no token for an empty text
        lists = [ids or alone for ids in self._model.encode([s[1:] for s in segments], num_threads=1)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), np.repeat(np.arange(len(lists)), sizes)


@lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """The worker's tokenizers; kept between tasks."""
    return ByteTokens(definition), PieceTokens(model)


@dataclass
class Aligned:
    """Distinct segments: counts per segment, links as id pairs, and the groups as text."""

    whole: np.ndarray
    counts: np.ndarray
    link_segment: np.ndarray
    link_pair: np.ndarray
    groups: list[bytes]


@lru_cache(maxsize=1)
def _written(ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id followed by each of the three marks, and how long that is."""
    words = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(ids)], object)
    return words, np.fromiter(map(len, words), np.int64, len(words))


def _spelt_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, segment: np.ndarray,
                  segments: int, ids: int) -> list[bytes]:
    """``a1,a2|b1;a3|b2`` of every segment; ``segment`` is that of each group."""
    key = np.concatenate([group_a * 2, group_b * 2 + 1])
    order = np.argsort(key, kind="stable")
    key = key[order]
    mark = np.where(np.append(key[1:] != key[:-1], True), key % 2 + 1, 0)
    words, sizes = _written(ids)
    at = mark * ids + np.concatenate([a, b])[order]
    text, ends = b"".join(words[at].tolist()), np.concatenate([[0], np.cumsum(sizes[at])])
    cuts = ends[np.searchsorted(segment[key // 2], np.arange(segments + 1))].tolist()
    return [text[x:y - 1] if y > x else b"" for x, y in zip(cuts, cuts[1:])]


def align(segments: list[str], first: ByteTokens, second: PieceTokens) -> Aligned:
    """Aligns the tokens of every segment, some thousand segments at a time."""
    lows = range(0, max(len(segments), 1), ALIGNED_AT_ONCE)
    parts = [_align(segments[low:low + ALIGNED_AT_ONCE], first, second) for low in lows]
    return Aligned(np.concatenate([p.whole for p in parts]), np.concatenate([p.counts for p in parts], axis=1),
                   np.concatenate([p.link_segment + low for p, low in zip(parts, lows)]),
                   np.concatenate([p.link_pair for p in parts]), [g for p in parts for g in p.groups])


def _align(segments: list[str], first: ByteTokens, second: PieceTokens) -> Aligned:
    """Aligns the tokens of every segment; each one starts with a space.

    Segments that one of the tokenizers does not spell out unchanged are not ``whole`` and have no
    tokens.
    """
    (a, in_a), (b, in_b) = first.encode(segments), second.encode(segments)
    whole = np.ones(len(segments), bool)
    for tokenizer, ids, owner in ((first, a, in_a), (second, b, in_b)):
        spelling = [tokenizer.spelling[i] for i in ids.tolist()]
        if b"".join(spelling) != "".join(segments).encode():
            cuts = np.searchsorted(owner, np.arange(len(segments) + 1)).tolist()
            whole &= np.array([b"".join(spelling[x:y]) == s.encode() for x, y, s in zip(cuts, cuts[1:], segments)], bool)
    a, in_a, b, in_b = a[whole[in_a]], in_a[whole[in_a]], b[whole[in_b]], in_b[whole[in_b]]
    long_a, long_b = first.sizes[a], second.sizes[b]
    size = int(long_a.sum())
    bytes_a, bytes_b = (Rows.of_ones(x, np.arange(size), size) for x in (long_a, long_b))
    links = bytes_a.times(bytes_b.transposed())

    ends_a, ends_b = np.cumsum(long_a), np.cumsum(long_b)
    ends = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
    group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
    one = lambda group: Rows.of_ones(np.ones(len(group), np.int64), group, len(ends))
    shared = one(group_a).times(one(group_b).transposed())

    segment = in_a[np.searchsorted(group_a, np.arange(len(ends)))]
    owner = links.owners()
    per = lambda x: np.bincount(x, minlength=len(segments))
    counts = np.stack([per(in_a), per(in_b), per(segment), per(in_a[owner]), per(in_a[shared.owners()])])
    return Aligned(whole, counts, in_a[owner], a[owner] << 32 | b[links.columns],
                   _spelt_groups(a, b, group_a, group_b, segment, len(segments), max(len(first.sizes), len(second.sizes))))


@dataclass
class Chunk:
    """Texts cut into segments: the document and the distinct segment of each, in order."""

    doc: np.ndarray
    code: np.ndarray
    rows: int
    aligned: Aligned

    @classmethod
    def of(cls, texts: pa.ChunkedArray, first: ByteTokens, second: PieceTokens) -> Chunk:
        data, limits = hashing.raw(texts)
        docs, begins, ends, prints = [], [], [], []
        low = 0
        while low < len(limits) - 1:
            high = max(low + 1, int(np.searchsorted(limits, limits[low] + hashing.SLICE_BYTES, "right")) - 1)
            base, chars = limits[low], data[limits[low]:limits[high]]
            if len(chars):
                cut = np.zeros(len(chars), bool)
                cut[1:] = (chars[1:] == 32) & (chars[:-1] > 32) & (chars[:-1] < 127)
                heads = limits[low:high] - base
                cut[heads[heads < limits[low + 1:high + 1] - base]] = True
                start = np.flatnonzero(cut)
                end = np.append(start[1:], len(chars))
                docs.append(np.searchsorted(limits[low:high + 1] - base, start, "right") - 1 + low)
                begins.append(start + base)
                ends.append(end + base)
                prints.append(hashing.span_prints(chars, start, end))
            low = high
        none = [np.zeros(0, np.int64)]
        doc, begin, end = (np.concatenate(x or none) for x in (docs, begins, ends))
        _, place, code = np.unique(np.concatenate(prints or none), return_index=True, return_inverse=True)
        text = data.tobytes() if len(place) else b""
        segments = [text[x:y].decode() for x, y in zip(begin[place].tolist(), end[place].tolist())]
        return cls(doc, code, len(limits) - 1, align(segments, first, second))

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sums up a value of the distinct segments over every document."""
        sums = np.concatenate([[0], np.cumsum(values[self.code])])
        cuts = np.searchsorted(self.doc, np.arange(self.rows + 1))
        return sums[cuts[1:]] - sums[cuts[:-1]]

    def broken(self) -> np.ndarray:
        """Documents of which some tokenizer does not keep every byte."""
        return self.per_doc((~self.aligned.whole).astype(np.int64)) > 0

    def links(self) -> tuple[np.ndarray, Rows]:
        """Distinct linked id pairs, and how often every document links each."""
        pairs, pair = np.unique(self.aligned.link_pair, return_inverse=True)
        segments = len(self.aligned.whole)
        links = Rows(np.searchsorted(self.aligned.link_segment, np.arange(segments + 1)), pair, np.ones(len(pair), np.int64), len(pairs))
        kept = np.flatnonzero(~self.broken()[self.doc])
        turns = np.flatnonzero(np.diff(self.doc[kept], prepend=-1))  # where the next document begins
        breaks = turns[np.flatnonzero(np.diff(turns // COUNTED_AT_ONCE, prepend=0))]
        parts = []
        for part in np.split(kept, breaks):
            used, times = np.unique(self.doc[part] * segments + self.code[part], return_counts=True)
            doc, code = np.divmod(used, max(segments, 1))
            low = int(doc[0]) if len(doc) else 0
            sizes = np.bincount(doc - low)
            held = Rows(np.concatenate([[0], np.cumsum(sizes)]), code, times, segments).times(links)
            parts.append((held.owners() + low, held.columns, held.values))
        doc, columns, values = (np.concatenate(x) for x in zip(*parts))
        return pairs, Rows(np.searchsorted(doc, np.arange(self.rows + 1)), columns, values, len(pairs))

    def digests(self, broken: np.ndarray) -> list[str]:
        cuts = np.searchsorted(self.doc, np.arange(self.rows + 1)).tolist()
        groups = np.empty(len(self.aligned.groups), object)
        groups[:] = self.aligned.groups
        return ["" if x == y or bad else hashlib.sha256(b";".join(groups[self.code[x:y]].tolist())).hexdigest()
                for x, y, bad in zip(cuts, cuts[1:], broken.tolist())]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Aligns the tokens of a byte-level BPE tokenizer (A) with those of a sentencepiece model (B).

    Both encode each text with a space before it.  Returns, one row per input row, ``id_col``; the
    number of tokens ``n_a`` and ``n_b``, of groups, of overlapping token pairs (``n_links``) and of
    pairs inside one group (``n_group_links``); ``n_best``, the links that no other partner of their
    A id exceeds in the number of documents that hold them; ``count_sum``, these numbers summed over
    the links; and ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2``.  Null and empty texts, and
    texts that one of the tokenizers does not reproduce byte by byte, have zeros and an empty digest.
    Ids only carry rows through.  The files are read where the job starts and sent to the workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        model = spark.sparkContext.broadcast((f.read(), g.read()))
    size = docs.agg(F.sum(F.octet_length(text_col)).alias("n")).first()["n"] or 0
    dealt = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col) != "", F.concat(F.lit(" "), text_col)).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(int(size // chunk_bytes) + 1)).alias("chunk"))

    def encode(part: pa.Table) -> pa.Table:
        """A row for every document, then one that lists the chunk's pairs and how many documents hold each."""
        chunk = Chunk.of(part["text"], *tokenizers(*model.value))
        broken, (pairs, links) = chunk.broken(), chunk.links()
        counts = [pa.array(np.append(np.where(broken, 0, chunk.per_doc(x)), 0)) for x in chunk.aligned.counts]
        lists = lambda cuts, values: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))
        ends = np.append(links.starts, links.starts[-1] + len(pairs))
        docs = np.bincount(links.columns, minlength=len(pairs))
        return pa.table([
            pa.array(np.full(chunk.rows + 1, part["chunk"][0].as_py())), pa.array([False] * chunk.rows + [True]),
            pa.chunked_array([*part["id"].chunks, pa.nulls(1, part["id"].type)]), *counts,
            pa.array([*chunk.digests(broken), ""], pa.string()),
            lists(ends, np.concatenate([links.columns, pairs])), lists(ends, np.concatenate([links.values, docs]))],
            ["chunk", "is_list", "id", *COUNTS, "groups_sha256", "pairs", "times"])

    def finish(part: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("pair")
        pairs, times = part["pairs"].combine_chunks(), part["times"].combine_chunks().flatten().to_numpy()
        held, cuts = pairs.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(pairs))])
        sums = []
        for name in ("best", "docs"):
            running = np.concatenate([[0], np.cumsum(totals[name].to_numpy()[held] * times)]) if len(held) else np.zeros(1, np.int64)
            sums.append(pa.array(running[cuts[1:]] - running[cuts[:-1]]))
        return pa.table([part["id"], *[part[c] for c in COUNTS], *sums, part["groups_sha256"]],
                        [id_col, *COUNTS, "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = "".join(f", {c} long" for c in COUNTS)
    encoded = stored(dealt.groupBy("chunk").applyInArrow(encode, (
        f"chunk long, is_list boolean, id {kind}{counts}, groups_sha256 string, pairs array<long>, times array<long>")), "token-alignment")
    held = encoded.filter("is_list").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "chunk", F.col("p.pairs").alias("pair"), F.col("p.times").alias("docs"))
    held = stored(held.withColumn("docs", F.sum("docs").over(Window.partitionBy("pair"))), "token-alignment")
    first_id = F.shiftright("pair", 32).alias("a")
    most = held.groupBy(first_id).agg(F.max("docs").alias("most"))  # as many rows as the vocabulary at most
    totals = held.withColumn("a", first_id).join(F.broadcast(most), "a").select(
        "chunk", "pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))
    return encoded.filter("not is_list").groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        finish, f"`{id_col}` {kind}{counts}, n_best long, count_sum long, groups_sha256 string")
