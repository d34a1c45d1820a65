"""Token ids and token counts of whole texts, word by word.

Both tokenizers split a text before they merge, so a word between white space always gives
the same tokens.  A worker therefore merges each distinct word once and looks it up afterwards.
Words outside the Latin blocks, where Unicode versions may differ, and texts with control
characters that only some libraries call white space, go to the tokenizer library whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreline.llm import hashing
from scoreline.session import ship_package

REMEMBERED = 300_000  # words a worker keeps; it starts afresh beyond them
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_SEGMENT = re.compile(r"\s*\S+|\s+")
_LATIN_END = "ɐ"


def byte_characters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTES = byte_characters()


def _visible(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(_BYTES)


class _Memory(dict):
    """Values of a function, kept for the keys asked for."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value

    def all(self, keys: list):
        if len(self) > REMEMBERED:
            self.clear()
        return map(self.__getitem__, keys)


class WordIds:
    """Ids of texts under a tokenizer that drops white space and lower-cases."""

    _PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._merge = self._library.model.tokenize
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._pieces = _Memory(self._merged)
        self._words = _Memory(self._word)

    def _merged(self, piece: str) -> bytes:
        return np.array([t.id for t in self._merge(_visible(piece))], "<u4").tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if max(word) >= _LATIN_END or any(s in word for s in self._special):
            return self._whole(word)
        return b"".join(self._pieces.all(self._PIECE.findall(word.lower())))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if _ODD_SPACE.search(text):
            return self._whole(text)
        return b"".join(self._words.all(text.split()))


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that, standing alone, are encoded as exactly one token."""
    library = Tokenizer.from_str(definition)
    back = {ord(shown): byte for byte, shown in _BYTES.items()}
    texts = []
    for entry in library.get_vocab(with_added_tokens=False):
        try:
            texts.append(bytes(back[ord(c)] for c in entry).decode())
        except (KeyError, UnicodeDecodeError):
            continue  # half a character never stands alone in a text
    found = library.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, found) if len(e.ids) == 1)


class TokenCounts:
    """Token counts under a byte-level tokenizer whose tokens may start with a space."""

    _PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, definition: str, whole: frozenset[str]):
        self._library = Tokenizer.from_str(definition)
        self._merge = self._library.model.tokenize
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._whole = whole
        self._segments = _Memory(self._segment)
        self._pieces = _Memory(lambda piece: len(self._merge(_visible(piece))))

    def _segment(self, segment: str) -> int:
        if max(segment) >= _LATIN_END:
            return len(self._library.encode(segment, add_special_tokens=False).ids)
        pieces = self._PIECE.findall(segment)
        rest = [p for p in pieces if p not in self._whole]
        return len(pieces) - len(rest) + sum(self._pieces.all(rest))

    def count(self, text: str) -> int:
        if _ODD_SPACE.search(text) or any(s in text for s in self._special):
            return len(self._library.encode(text, add_special_tokens=False).ids)
        return sum(self._segments.all(_SEGMENT.findall(text)))


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The worker's encoder for a tokenizer definition; kept between tasks."""
    return WordIds(definition)


@lru_cache(maxsize=2)
def _token_counts(definition: str, whole: frozenset[str]) -> TokenCounts:
    return TokenCounts(definition, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    Which vocabulary strings encode alone as one token is settled once, before the job; such
    pre-tokens are counted directly and only the rest are merged.  Counts equal those of the
    tokenizer library without added special tokens; special strings inside a text count as
    the library reads them.  Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``,
    one row per input row.  Null and empty texts have 0 bytes and 0 tokens; ids only carry
    rows through.  The tokenizer file is read where the job starts and sent to the workers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    model = spark.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches):
        counter = _token_counts(*model.value)
        for batch in batches:
            _, limits = hashing.raw(batch.column(1))
            counts = [counter.count(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(limits), pa.int64()), pa.array(counts, pa.int64())],
                [id_col, "n_bytes", "n_tokens"])

    counted = docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
