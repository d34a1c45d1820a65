"""Ranking operators that stay distributed when one group holds most rows.

``rank_within`` gives every row its 1-based position inside its group.  A window
partitioned by the group would sort a hot group (the biggest sport, say) in one
task; instead the rows are range-partitioned on (group, order), each partition is
sorted locally, and a row's rank is its local index plus the number of rows of
its group in earlier partitions.  That count comes from a table with one row per
(partition, group) pair, which is small whatever the skew.  The sorted rows are
checkpointed to the shared checkpoint folder once, so the index and the counts
come from the same data, and a lost executor cannot change either.

``top_k`` keeps the first k rows of each group with ``row_number``; Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so at most k rows per group
and map task cross the network.

``best_with_ties`` keeps every row whose value equals the extreme one; the extreme
is one global aggregate, computed as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows sorted over all partitions, with their place in ``_row``; written to the checkpoint folder once.

    ``_row`` grows with the order: the partition's number, followed by the row's index in 33 bits.
    """
    from scoreline.session import shared_root

    shared_root(df.sparkSession)
    spread = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    return spread.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank",
                kind: str = "int") -> DataFrame:
    """Adds ``name``: the row's position 1, 2, ... within its ``by`` group under ``order``.

    ``order`` must be a total order inside each group (end it with a key column) so
    that positions are reproducible.  Null group keys form their own group.  Groups of
    more than 2**31 rows need ``kind="bigint"``.
    """
    ordered = sorted_rows(df, [*[F.col(c) for c in by], *order]).withColumns({
        "_part": F.shiftright("_row", _INDEX_BITS), "_idx": F.col("_row").bitwiseAND((1 << _INDEX_BITS) - 1)})
    spans = ordered.groupBy("_part", *by).agg(F.min("_idx").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    s = (spans if by else F.broadcast(spans)).alias("_s")  # one row per partition without groups
    o = ordered.alias("_o")
    cond = F.col("_o._part") == F.col("_s._part")
    for c in by:
        cond = cond & F.col(f"_o.{c}").eqNullSafe(F.col(f"_s.{c}"))
    ranked = o.join(s, cond, "inner").select(
        *[F.col(f"_o.{c}") for c in df.columns],
        (F.col("_s._before") + F.col("_o._idx") - F.col("_s._first") + 1).cast(kind).alias(name),
    )
    return ranked


def position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Adds ``name``: the row's 1-based position in the whole table under ``order``."""
    return rank_within(df, [], order, name, kind)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with their rank."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def best_with_ties(df: DataFrame, value: Column, largest: bool = True) -> DataFrame:
    """Every row whose ``value`` equals the largest (or smallest) one; none if empty."""
    extreme = df.agg((F.max if largest else F.min)(value).alias("v")).scalar()
    return df.filter(value == extreme)
