"""Sums of doubles: independent of the row order, or exactly in it."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.functions import exact_sums
from scoreline.functions.exact_sums import rounded_total, whole_part
from scoreline.functions.scoring import rating_of
from scoreline.operators.ordered_sum import ordered_sum


def _values(random, n):
    """Rating-like changes, any magnitude, and values that cancel."""
    usual = 32 * random.choice([1, 0.7, 0.3, -0.3, 0.06], n) + 10000 / random.integers(1, 5000, n)
    wild = random.normal(size=n) * 2.0 ** random.integers(-1060, 1000, n)
    values = np.where(random.random(n) < 0.5, usual, wild)
    return [*values.tolist(), *(-values[: n // 2]).tolist(), 5e-324, 0.0]


def test_totals_equal_fsum(spark):
    random = np.random.default_rng(1)
    groups = {g: _values(random, int(random.integers(1, 9))) for g in range(400)}
    rows = spark.createDataFrame([(g, x) for g, v in groups.items() for x in v], "g int, x double").orderBy(F.rand(3))
    got = rows.groupBy("g").agg(rounded_total(F.collect_list(whole_part(F.col("x")))).alias("t")).collect()
    assert {r.g: r.t for r in got} == {g: math.fsum(v) for g, v in groups.items()}


def test_ratings_on_a_rounding_boundary_do_not_depend_on_the_order(spark):
    """The exact sum is the double next to 1299.9999995, which rounds up to 1300."""
    changes = [99.9999995 - 2.0 ** -20, 2.0 ** -20, 1e9 + 0.1, -(1e9 + 0.1)]
    expected = int(round(math.fsum([1200.0, *changes]) + 1e-13, 6))
    for order in (changes, changes[::-1], changes[2:] + changes[:2]):
        rows = spark.createDataFrame([(x,) for x in order], "x double")
        assert rows.agg(rating_of(F.collect_list(whole_part(F.col("x")))).alias("r")).first()["r"] == expected == 1300


@pytest.mark.parametrize("start", [1200.0, 0.0, -3.0])
def test_ordered_sums_equal_a_loop(spark, start):
    """Group 0 is cut into some hundred blocks; its sums have ties and cross powers of two and zero."""
    random = np.random.default_rng(7)
    n = 12_000
    steps = np.where(random.random(n) < 0.4, random.integers(-9, 10, n) * 2.0 ** -43, 32 * random.choice([1, -0.3, -0.06, 0.7, -1], n)
                     + 10 / random.integers(1, 500, n))
    group = np.where(random.random(n) < 0.8, 0, random.integers(1, 40, n))
    expected = {}
    for g, x in zip(group.tolist(), steps.tolist()):
        expected[g] = expected.get(g, start) + x
    rows = spark.createDataFrame(list(zip(group.tolist(), range(n), steps.tolist())), "g long, i long, x double").orderBy(F.rand(1))
    got = ordered_sum(rows, "g", ["i"], "x", start, block_bits=6).collect()
    assert {r.g: r.total for r in got} == expected


def test_short_sums_equal_long_ones(spark):
    rng = random.Random(3)
    part = lambda: (rng.randint(-3, -1), Decimal(rng.randint(-10 ** rng.randint(1, 16), 10 ** rng.randint(1, 16))))
    rows = [([part() for _ in range(rng.randint(1, 9))],) for _ in range(300)]
    parts, low = F.col("parts"), F.array_min(F.col("parts.level"))
    found = spark.createDataFrame(rows, f"parts array<{exact_sums.PART}>").select(
        exact_sums._is_short(parts, low), exact_sums._short_total(parts, low), exact_sums._long_total(parts)).collect()
    assert all(short and a == b for short, a, b in found)
