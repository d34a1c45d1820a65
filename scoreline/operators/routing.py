"""Routing: each line goes to the topic of its kind, or to every topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_of(kind: Column, topics: Mapping[str, str]) -> Column:
    """An array with the topic of a known kind, or every topic for any other kind."""
    expr = None
    for k, t in topics.items():
        expr = (F.when(kind == k, F.array(F.lit(t))) if expr is None
                else expr.when(kind == k, F.array(F.lit(t))))
    return expr.otherwise(F.array(*[F.lit(t) for t in topics.values()]))


def route(lines: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    """One row per (topic, line): once for a known kind, once per topic otherwise."""
    return lines.select(F.explode(topic_of(F.col("kind"), topics)).alias("topic"), "*")
