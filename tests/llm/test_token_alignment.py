"""Links between the tokens of two tokenizers, against the libraries and plain loops."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from scoreline.llm import token_alignment
from scoreline.llm.sparse import Rows
from scoreline.llm.tokens import byte_characters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# made up for the test: odd spacing, other scripts, special strings, a text that the second tokenizer changes
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "  two  spaces \n\n and\ttabs ", "naïve café — ½ price!!",
         "日本語 の テキスト　全角", "<|endoftext|> <s> and </s>", "a ▁ b", "", None, " ", "x", "\x00 zero\x1f", "🙂🙂 ok", "don't we're 12345",
         "a b   c", "word " * 300]


def _spans(spelling):
    ends = np.cumsum([len(x) for x in spelling])
    return [(int(e) - len(x), int(e)) for e, x in zip(ends, spelling)]


def _expected(texts):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    back = {shown: byte for byte, shown in byte_characters().items()}
    held, rows = Counter(), []
    for text in texts:
        links, groups, a, b = [], [], [], []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            spelt = [bytes(back[c] for c in first.id_to_token(i)) for i in a]
            pieces = [second.id_to_piece(i) for i in b]
            pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
            if not b"".join(spelt) == b"".join(pieces) == (" " + text).encode():
                a, b, spelt, pieces = [], [], [], []
            sa, sb = _spans(spelt), _spans(pieces)
            links = [(a[i], b[j]) for i, x in enumerate(sa) for j, y in enumerate(sb) if x[0] < y[1] and y[0] < x[1]]
            low = 0
            for end in sorted({e for _, e in sa} & {e for _, e in sb}):
                groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if low <= s and e <= end)
                                       for ids, spans in ((a, sa), (b, sb))))
                low = end
        held.update(set(links))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(a, b, g, len(x), sum(held[p] == most[p[0]] for p in x), sum(held[p] for p in x), d) for a, b, g, x, d in rows]


@pytest.mark.parametrize("chunk_bytes", [200, 1 << 20])
def test_alignment_equals_plain_loops(spark, chunk_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk string")
    got = token_alignment.align_tokens(docs, *FILES, chunk_bytes=chunk_bytes).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got] == _expected(TEXTS)


def test_null_and_repeated_ids_keep_their_rows_and_an_empty_table_is_fine(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_a for r in token_alignment.align_tokens(docs, *FILES).collect()) == [0, 2, 2, 2]
    assert token_alignment.align_tokens(docs.limit(0), *FILES).collect() == []


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))

    def rows(dense):
        at = np.nonzero(dense)
        return Rows(np.searchsorted(at[0], np.arange(len(dense) + 1)), at[1], dense[at], dense.shape[1])

    def dense(sparse, shape):
        out = np.zeros(shape, int)
        out[sparse.owners(), sparse.columns] = sparse.values
        return out

    assert (dense(rows(a).times(rows(b)), (7, 9)) == a @ b).all()
    assert (dense(rows(a).transposed(), (5, 7)) == a.T).all()
