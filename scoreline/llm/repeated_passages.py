"""Removal of passages that occur more than once in the corpus.

Every run of ``window`` words is counted in two passes.  The first adds the count-min sketches
of all chunks of documents; a sketch can only overestimate, so a window that it counts once is
unique.  The second groups the remaining windows exactly, by 128-bit fingerprints.  Every word
covered by a window that starts at two or more places is cut from its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreline.llm import hashing, key_counts

_SKETCH, _EXACT = 1, 2


def _estimated(first: np.ndarray, prints: np.ndarray, bins: int, answers: pa.Table) -> np.ndarray:
    """Which windows the merged sketch counts at least twice."""
    _, place, _ = key_counts.distinct(key_counts.cells(prints, bins))
    return key_counts.received(answers, _SKETCH)[place] >= 2 if len(first) else np.zeros(0, bool)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                   carry: tuple[str, ...] = (), chunk_bytes: int = key_counts.CHUNK_BYTES) -> DataFrame:
    """Texts without the words that a repeated run of ``window`` words covers.

    Returns ``id_col``, ``text`` (line breaks and spacing between kept words stay), ``n_words``,
    ``n_removed`` and the columns named in ``carry``, one row per input row.  Windows are judged on the input texts; a
    repetition inside one text counts too.  Null text counts as empty and comes back empty;
    texts shorter than a window are unchanged; equal texts lose the same words.  Ids only
    carry rows through: they may be null or repeat.  An empty table gives an empty table.
    """
    dealt, bins = key_counts.chunked(docs, id_col, text_col, chunk_bytes, carry)
    types = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    id_type = docs.schema[id_col].dataType.simpleString()

    def sketch(chunk: int, part: pa.Table) -> pa.Table:
        _, prints = hashing.words(part["text"]).windows(window)
        keys, _, counts = key_counts.distinct(key_counts.cells(prints, bins))
        return key_counts.pack(chunk, _SKETCH, keys, np.minimum(counts, 2), bins, as_cells=True)

    def candidates(part: pa.Table, answers: pa.Table):
        found = hashing.words(part["text"], seeds=2)
        first, prints = found.windows(window)
        likely = _estimated(first, prints, bins, answers)
        pairs = np.stack([prints[likely], found.windows(window, seed=1)[1][likely]], axis=1)
        return found, first[likely], key_counts.distinct(pairs)

    def exact(chunk: int, part: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, (keys, _, counts) = candidates(part, answers)
        return key_counts.pack(chunk, _EXACT, keys, np.minimum(counts, 2), bins)

    def cut(chunk: int, part: pa.Table, answers: pa.Table) -> pa.Table:
        found, first, (_, place, _) = candidates(part, answers)
        starts = first[key_counts.received(answers, _EXACT)[place] >= 2] if len(first) else first
        edge = np.zeros(len(found.doc) + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + window, -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed = np.bincount(found.doc[gone], minlength=found.rows)
        texts = _without(part["text"], found, gone, removed)
        carried = [part[f"carried_{i}"] for i in range(len(carry))]
        return pa.table([part["id"], texts, pa.array(found.counts()), pa.array(removed), *carried],
                        [id_col, "text", "n_words", "n_removed", *carry])

    totals = key_counts.totals_of(key_counts.send(dealt, sketch))
    repeats = key_counts.totals_of(key_counts.answer(dealt, totals, exact, key_counts.SENT))
    return key_counts.answer(dealt, totals.unionByName(repeats), cut,
                             f"`{id_col}` {id_type}, text string, n_words long, n_removed long{types}")


def _without(texts: pa.ChunkedArray, found: hashing.Words, gone: np.ndarray, removed: np.ndarray) -> pa.Array:
    """Texts with each run of removed words cut out, up to the next kept word."""
    out = [t or "" for t in texts.to_pylist()]
    limits = np.searchsorted(found.doc, np.arange(found.rows + 1))
    for row in np.flatnonzero(removed):
        a, b = limits[row], limits[row + 1]
        text, keep = out[row].encode(), ~gone[a:b]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
        start = found.start[a:b]
        pieces = [text[start[i]:start[j] if j < b - a else None] for i, j in turns.reshape(-1, 2)]
        out[row] = b"".join(pieces).decode()
    return pa.array(out, pa.string())
