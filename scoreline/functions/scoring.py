"""Scoring formulas as native column expressions.

Floating-point steps keep the grouping of the scoring formulas, because the
results are truncated and truncation exposes the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline import rules
from scoreline.functions.exact_sums import rounded_total


def _lookup(col: Column, table: dict, default) -> Column:
    expr = None
    for key, value in table.items():
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    return expr.otherwise(F.lit(default))


def medal_points(year: Column, medal: Column) -> Column:
    """Points of one medal in its Games; null for any other year or medal value."""
    expr = None
    for y, table in rules.MEDAL_POINTS.items():
        for m, points in table.items():
            cond = (year == y) & (medal == m)
            expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.cast(T.IntegerType())


def uppercase_strings(df: DataFrame) -> DataFrame:
    """Upper-cases every string column (full Unicode mapping, so ß becomes SS)."""
    return df.select([
        F.upper(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def submission_points(status: Column, difficulty: Column, runtime: Column, time_taken: Column) -> Column:
    """Leaderboard points of one competition submission, truncated toward zero."""
    weight = _lookup(status, rules.POINTS_STATUS, 0) * _lookup(difficulty, rules.POINTS_DIFFICULTY, 0)
    speed = F.when(runtime > 0, F.lit(rules.SPEED_NUMERATOR) / runtime.cast("double")).otherwise(F.lit(0.0))
    bonus = F.greatest(F.lit(1.0), (F.lit(1.0) + speed) - F.lit(rules.TIME_PENALTY) * time_taken.cast("double"))
    return (weight.cast("double") * bonus).try_cast("bigint")


def whole_sum(name: str) -> Column:
    """The sum of a whole-number column with room for any number of 64-bit values."""
    return F.sum(F.col(name).cast("decimal(20,0)")).cast("decimal(38,0)")


def rating_delta(status: Column, difficulty: Column, runtime: Column) -> Column:
    """Rating change of one submission: K * (status * difficulty) + 10000 / runtime."""
    weight = _lookup(status, rules.RATING_STATUS, 0.0) * _lookup(difficulty, rules.RATING_DIFFICULTY, 0.0)
    return F.lit(rules.K_FACTOR) * weight + F.lit(rules.SPEED_NUMERATOR) / runtime


def rating_of(parts: Column, start: int = rules.START_RATING) -> Column:
    """The final rating from the exact parts of a user's changes, in any order."""
    first = F.struct(F.lit(0).alias("level"), F.lit(start).cast("decimal(38,0)").alias("amount"))
    return final_rating(rounded_total(F.concat(F.array(first), parts)))


def final_rating(total: Column, decimals: int = rules.RATING_DECIMALS) -> Column:
    """A rating sum rounded half away from zero, then truncated toward zero.

    A rating outside the 64-bit range (a crafted runtime such as 1e-300) becomes
    null instead of failing the job.
    """
    return F.round(total, decimals).try_cast("bigint")
