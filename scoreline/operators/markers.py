"""End markers: the in-band line that closes a collection window.

A marker is located by one global ``min`` over arrival positions, computed as a
scalar subquery (a one-row aggregate with partial aggregation on every task);
rows are then kept or dropped by comparing their position with it.  No join, and
nothing but the one position reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival() -> Column:
    """The arrival position of a row: ``(received_at, line_id)``, compared in that order."""
    return F.struct(F.col("received_at"), F.col("line_id"))


def first_position(rows: DataFrame, predicate: Column) -> Column:
    """Scalar subquery: the earliest position among rows matching ``predicate``, or null."""
    return rows.filter(predicate).agg(F.min(arrival()).alias("m")).scalar()


def before(rows: DataFrame, marker: Column) -> DataFrame:
    """Rows strictly before ``marker``; every row when there is no marker."""
    return rows.filter(marker.isNull() | (arrival() < marker))


def at_or_after(rows: DataFrame, marker: Column) -> DataFrame:
    """Rows at or after ``marker`` (its copies included); none when there is no marker."""
    return rows.filter(marker.isNotNull() & (arrival() >= marker))


def with_marker(rows: DataFrame, marker: Column) -> DataFrame:
    """Adds ``marker_line_id`` and ``marker_at`` of ``marker``."""
    return rows.withColumns({"marker_line_id": marker.getField("line_id"),
                             "marker_at": marker.getField("received_at")})
