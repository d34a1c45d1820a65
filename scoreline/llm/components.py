"""Connected components of a graph given as a table of edges, by alternating stars.

Every round hangs each node's larger neighbours on its smallest one, then does the same for its
smaller neighbours.  Paths shrink to stars in a few rounds whatever their length, and the number
of edges never grows.  Rounds are written to the shared work folder, so lost executors only
cost the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import work_dir


def stored(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written once to the shared work folder and read from there."""
    path = work_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replaces each edge (a, b) by one to the smallest node next to ``a``, or ``a`` itself."""
    lowest = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    joined = edges.join(lowest, "a")
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.select("a", F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (a, b) of edges to rows (``id``, ``component``), the smallest id that is reachable.

    Only nodes with an edge to another node appear.  Directions, repeated edges and loops do
    not matter; edges with a null end are ignored.
    """
    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "components")
    mark = None
    while True:
        seen = now.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if seen == mark or not seen["n"]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark = seen
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = stored(_hang(_hang(both, larger_only=True), larger_only=False), "components")
