"""Sums of doubles that do not depend on the order of the rows.

A double is a whole number times a power of two.  :func:`whole_part` writes it as ``amount`` times
``2 ** (32 * level)``, so amounts of one level add up as whole numbers, without rounding and in any
order.  :func:`rounded_total` puts the sums of all levels together and rounds once: the result is the
double that is closest to the exact sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = "struct<level:int,amount:decimal(38,0)>"
_WHOLE = "decimal(38,0)"
_BITS = 32
_SMALLEST = -1074  # the exponent of the smallest double


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent.cast("double"))


def whole_part(value: Column) -> Column:
    """``struct(level, amount)`` of a double; null for null.

    An infinity stands above all finite levels, each sign on its own, so no sum gets back below it.
    """
    # the logarithm may be off by one, so the unit is taken two bits finer than needed
    unit = F.greatest(F.floor(F.log2(F.abs(value))).cast("int") - 54, F.lit(_SMALLEST))
    unit = F.when(value == 0, F.lit(0)).otherwise(unit)
    level = F.floor(unit / _BITS).cast("int")
    # a unit below the smallest normal number is reached in two exact steps
    count = value / _power(F.greatest(unit, F.lit(-1000))) / _power(F.least(unit + 1000, F.lit(0)))
    amount = count.cast("decimal(20,0)") * _power(unit - level * _BITS).cast("decimal(11,0)")
    endless = lambda sign, level: F.struct(F.lit(level).alias("level"), F.lit(sign).cast(_WHOLE).alias("amount"))
    return (F.when(value == float("inf"), endless(1, 40)).when(value == float("-inf"), endless(-1, 44))
            .when(value.isNotNull(), F.struct(level.alias("level"), amount.cast(_WHOLE).alias("amount"))))


def rounded_total(parts: Column) -> Column:
    """The double closest to the sum of an array of parts; every level may occur several times.

    Most sums fit in one whole number, which is rounded once on its way to a double.
    """
    low = F.array_min(F.transform(parts, lambda p: p["level"]))
    return F.when(_is_short(parts, low), _short_total(parts, low)).otherwise(_long_total(parts))


def _is_short(parts: Column, low: Column) -> Column:
    """Whether up to ten parts, counted in units of the lowest level, stay within 38 digits and a normal double."""
    most = F.array(*[F.lit(f"1e{n}").cast(_WHOLE) for n in (36, 27, 17)])
    return (F.size(parts) <= 10) & low.between(-20, 20) & F.forall(parts, lambda p: F.abs(p["amount"]) < F.get(most, p["level"] - low))


def _short_total(parts: Column, low: Column) -> Column:
    units = F.array(*[F.lit(str(2 ** (_BITS * n))).cast(_WHOLE) for n in range(3)])
    total = F.aggregate(parts, F.lit(0).cast(_WHOLE),
                        lambda total, p: (total + (p["amount"] * F.get(units, p["level"] - low)).cast(_WHOLE)).cast(_WHOLE))
    return total.cast("double") * _power(low * _BITS)


def _long_total(parts: Column) -> Column:
    """The sum of any parts, by digits of 32 bits."""
    base, half = F.lit(2 ** _BITS).cast(_WHOLE), F.lit(2 ** (_BITS - 1)).cast(_WHOLE)
    zero = F.lit(0).cast(_WHOLE)
    low, high = F.array_min(F.transform(parts, lambda p: p["level"])), F.array_max(F.transform(parts, lambda p: p["level"]))

    def carry_on(state: Column, level: Column) -> Column:
        """Leaves a digit between minus and plus half the base at each level, and carries the rest up."""
        here = F.aggregate(F.filter(parts, lambda p: p["level"] == level), state["carry"],
                           lambda total, p: (total + p["amount"]).cast(_WHOLE))
        rest = here % base
        digit = F.when(rest >= half, rest - base).when(rest < -half, rest + base).otherwise(rest).cast(_WHOLE)
        carry = ((here - digit).cast(_WHOLE) / base).cast(_WHOLE)
        return F.struct(carry.alias("carry"), F.concat(F.array(F.struct(level.alias("level"), digit.alias("digit"))), state["digits"]).alias("digits"))

    start = F.struct(zero.alias("carry"), F.array().cast("array<struct<level:int,digit:decimal(38,0)>>").alias("digits"))
    digits = F.aggregate(F.sequence(low, high + 4), start, carry_on, lambda state: state["digits"])

    def add_digit(state: Column, d: Column) -> Column:
        """Three digits from the first one that counts hold more than a double does; of the rest, only the sign matters."""
        taken = F.when((state["taken"] > 0) | (d["digit"] != 0), state["taken"] + 1).otherwise(0)
        top = F.when(taken <= 3, state["top"] * base + d["digit"]).otherwise(state["top"]).cast(_WHOLE)
        rest = F.when((taken > 3) & (state["rest"] == 0), F.signum(d["digit"]).cast("int")).otherwise(state["rest"])
        level = F.when(taken <= 3, d["level"]).otherwise(state["level"])
        return F.struct(taken.alias("taken"), top.alias("top"), rest.alias("rest"), level.alias("level"))

    nothing = F.struct(F.lit(0).alias("taken"), zero.alias("top"), F.lit(0).alias("rest"), F.lit(0).alias("level"))

    def value(state: Column) -> Column:
        whole = (state["top"] * 4 + state["rest"]).cast(_WHOLE).cast("double")
        exponent = state["level"] * _BITS - 2
        return whole * _power(F.greatest(exponent, F.lit(-1000))) * _power(F.least(exponent + 1000, F.lit(0)))

    return F.aggregate(digits, nothing, add_digit, value)
