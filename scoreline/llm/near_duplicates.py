"""Groups of near-duplicate documents by a Hamming join of min-wise signatures.

Every document's set of word n-grams gets a signature of short symbols.  Signatures are split into
chunks by the pigeonhole principle, and keys that allow one error per chunk bring all pairs within
the signature distance together (:mod:`scoreline.llm.minhash`).  Candidates are confirmed on their
full sets (:mod:`scoreline.llm.linked_sets`).  Equal sets are joined first and compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.minhash import Signatures
from scoreline.llm.shingles import group_similar


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` hundredths.

    Elements are the distinct runs of ``words`` words (split at ASCII white space, A-Z read as a-z).
    Returns ``id_col``, ``n_shingles``, ``component_id``, the smallest id that links lead to, its own
    included, and ``kept``, whether that is the row's own id; one row per input row.  Null and empty
    texts have no elements and link with nothing; shorter texts count as one element.  Rows without
    an id link nothing; they get the component of their exact copies, or null, and are not kept.
    Different texts must not share an id; repeated rows are fine.  An empty table gives an empty table.
    """
    signatures = Signatures(percent)

    def sign(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        used = np.flatnonzero(np.diff(starts))
        symbols = np.zeros((len(starts) - 1, signatures.length), np.uint16)
        symbols[used] = signatures.of(values, np.append(starts[used], starts[-1]))
        return pa.array([row.tobytes() for row in symbols], pa.binary())

    found = group_similar(docs, id_col, text_col, words, percent, sign, "binary", signatures.keys)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return found.withColumn("kept", kept).withColumnRenamed("id", id_col)
