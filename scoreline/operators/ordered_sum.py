"""Running sums in double precision, added one value at a time, without one task per group.

Each step of such a sum rounds to the unit of its current power-of-two range, so the result depends
on every earlier value.  But within one range, a start that is moved by an even number of units moves
all later sums by the same amount.  A group's rows are therefore cut into blocks, and every block is
added up from two neighbouring starts, an even and an odd multiple of the unit, that are close to the
true one.  Going through the blocks in order, the true start selects one of the two and gives the true
end.  Only blocks that come close to the edge of a range keep their values and are added up one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.ranking import sorted_rows

BLOCK_BITS = 12


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent.cast("double"))


def _walk(start: Column) -> Column:
    """The sum of ``steps`` from ``start``, and the lowest and highest value on the way."""
    here = F.struct(start.alias("end"), start.alias("low"), start.alias("high"))

    def add(state: Column, step: Column) -> Column:
        end = state["end"] + step
        return F.struct(end.alias("end"), F.least(state["low"], end).alias("low"), F.greatest(state["high"], end).alias("high"))

    return F.aggregate("steps", here, add)


def ordered_sum(rows: DataFrame, key: str, order: Sequence[str], value: str, start: float, name: str = "total",
                block_bits: int = BLOCK_BITS) -> DataFrame:
    """``key`` and ``start`` plus its values, added in ``order`` as a loop over doubles would.

    Rows that tie in ``order`` must have equal values.  A block has ``2 ** block_bits`` rows at most.
    """
    placed = sorted_rows(rows.select(key, *order, value), [F.col(c) for c in (key, *order)])
    placed = placed.select(F.col(key).alias("key"), "_row", F.col(value).alias("step"), F.shiftright("_row", block_bits).alias("block"))

    sizes = placed.groupBy("key", "block").agg(F.count("*").alias("n"), F.sum("step").alias("sum"), F.sum(F.abs("step")).alias("size"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    # neither this start nor the true one is further from the exact sum than all roundings together
    starts = sizes.select("key", "block", (F.lit(start) + so_far("sum")).alias("near"), (so_far("n") == 0).alias("is_first"),
                          ((so_far("n") + 4) * (so_far("size") + abs(start)) * 2.0 ** -51).alias("off"))

    size = F.abs("near")
    guess = F.when(size.between(1e-280, 1e280), F.floor(F.log2(size)))
    exponent = F.when(_power(guess) > size, guess - 1).when(_power(guess + 1) <= size, guess + 1).otherwise(guess)
    blocks = placed.groupBy("key", "block").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_row", "step"))), lambda x: x["step"]).alias("steps"))
    blocks = blocks.join(starts, ["key", "block"]).withColumn("floor", _power(exponent)).withColumn("unit", F.col("floor") * 2.0 ** -52)
    even = F.when(F.col("is_first"), F.lit(start)).otherwise(F.floor(F.col("near") / F.col("unit") / 2) * 2 * F.col("unit"))
    walked = blocks.withColumn("even", even).withColumn("odd", F.col("even") + F.col("unit")).withColumns(
        {"from_even": _walk(F.col("even")), "from_odd": F.when(~F.col("is_first"), _walk(F.col("odd")))})
    low, high = F.least("from_even.low", "from_odd.low") - F.col("off"), F.greatest("from_even.high", "from_odd.high") + F.col("off")
    inside = F.when(F.col("near") > 0, (low > F.col("floor")) & (high < 2 * F.col("floor"))).otherwise(
        (high < -F.col("floor")) & (low > -2 * F.col("floor")))
    safe = F.col("is_first") | F.coalesce(inside, F.lit(False))
    summary = walked.select("key", F.struct(
        "block", "is_first", "even", "odd", "unit", F.col("from_even.end").alias("even_end"), F.col("from_odd.end").alias("odd_end"),
        F.when(~safe, F.col("steps")).alias("steps")).alias("b"))

    def go_on(total: Column, b: Column) -> Column:
        moved = F.when(F.pmod((total - b["even"]) / b["unit"], F.lit(2.0)) == 0, b["even_end"] + (total - b["even"])).otherwise(
            b["odd_end"] + (total - b["odd"]))
        return (F.when(b["is_first"], b["even_end"]).when(b["steps"].isNotNull(), F.aggregate(b["steps"], total, lambda x, y: x + y))
                .otherwise(moved))

    in_order = F.array_sort(F.collect_list("b"), lambda x, y: F.signum(x["block"] - y["block"]).cast("int"))
    return summary.groupBy("key").agg(F.aggregate(in_order, F.lit(float(start)), go_on).alias(name)).withColumnRenamed("key", key)
