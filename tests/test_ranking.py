"""Ranking operators against brute-force versions on skewed random data."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreline.operators.ranking import best_with_ties, position, rank_within, top_k


def _skewed(spark, n=5000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((i, group, rnd.choice([None, 1, 2, 3, 5]), rnd.choice(["x", "y", None])))
    return spark.createDataFrame(rows, "id long, g string, v int, s string").repartition(13)


def _order():
    return [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_first(), F.col("id").asc()]


def test_rank_within_equals_row_number(spark):
    df = _skewed(spark)
    got = {r.id: r.rank for r in rank_within(df, ["g"], _order()).collect()}
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(*_order()))).collect()}
    assert got == want


def test_position_equals_global_row_number(spark):
    df = _skewed(spark, n=3000, seed=3)
    got = {r.id: r.position for r in position(df, _order()).collect()}
    assert sorted(got.values()) == list(range(1, 3001))
    want = {r.id: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*_order()))).collect()}
    assert got == want


def test_top_k_and_ties(spark):
    df = _skewed(spark, n=500, seed=11)
    got = {(r.g, r.rank): r.id for r in top_k(df, ["g"], _order(), 2).collect()}
    full = rank_within(df, ["g"], _order()).filter("rank <= 2").collect()
    assert got == {(r.g, r.rank): r.id for r in full}
    best = best_with_ties(df, F.col("v"))
    assert {r.id for r in best.collect()} == {r.id for r in df.filter("v = 5").collect()}
    assert best_with_ties(df.limit(0), F.col("v")).count() == 0
