"""Raw event lines: trimmed, blanks dropped, split into tokens, in arrival order.

Arrival order is ascending ``(received_at, line_id)``; copies of a re-delivered
line share their position.  The kind of a line is its first token, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.text import head_parts, tokens, trimmed


def scan_lines(log: DataFrame) -> DataFrame:
    """``line_id, received_at, value`` for every row whose trimmed line is not empty."""
    rows = split_once(log.select("line_id", "received_at", "line"), "value", trimmed(F.col("line")))
    return rows.filter(F.col("value") != "").drop("line")


def split_once(rows: DataFrame, name: str, expr) -> DataFrame:
    """Adds column ``name`` = ``expr``, evaluated once per row.

    The column comes out of a one-element ``explode``.  Filters that use it then
    stay above the generator and read the stored array, instead of being pushed
    below it with the split inlined into every reference, which would repeat
    the regular expressions once per reference.
    """
    return rows.select("*", F.explode(F.array(expr)).alias(name))


def coding_lines(log: DataFrame) -> DataFrame:
    """Scanned coding lines with their tokens and kind."""
    return (split_once(scan_lines(log), "tokens", tokens(F.col("value")))
            .withColumn("kind", F.get(F.col("tokens"), 0)))


def kinds_only(log: DataFrame) -> DataFrame:
    """Scanned lines with just their kind: the router needs nothing else, so the line is
    split once into at most two parts instead of into every token."""
    return (split_once(scan_lines(log), "_head", head_parts(F.col("value"), 2))
            .withColumn("kind", F.get(F.col("_head"), 0)).drop("_head"))


def social_lines(log: DataFrame) -> DataFrame:
    """Scanned social lines split into at most five parts, with their kind."""
    return (split_once(scan_lines(log), "parts", head_parts(F.col("value"), 5))
            .withColumn("kind", F.get(F.col("parts"), 0)))


def read_text_lines(spark, path: str) -> DataFrame:
    """Plain text logs as an event log: one row per line, in order of file path and line.

    Spark reads blocks of files in any order, so blocks are numbered by path and start, and
    a line's id is its block's number followed by its place in the block.  ``received_at`` is
    left null, so arrival order is the order of the ids.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place"), F.col("value").alias("line"))
    blocks = rows.select("_file", "_start").distinct()  # a row per file split
    blocks = blocks.withColumn("_block", F.row_number().over(Window.orderBy("_file", "_start")).cast("bigint"))
    return rows.join(blocks, ["_file", "_start"]).select(
        F.shiftleft("_block", 33).bitwiseOR(F.col("_place")).alias("line_id"),
        F.lit(None).cast("timestamp").alias("received_at"), "line")
