"""Strict integer parsing and fixed-decimal formatting of amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An integer field: optional minus sign and 1 to 18 ASCII digits, with any
#: number of surrounding spaces.  Decimals, exponents, hex, NaN and full-width
#: digits are not integers.  The end is ``\\z``: ``$`` would let a final line break pass.
INTEGER_FIELD = r"^ *-?[0-9]{1,18} *\z"


def is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_FIELD)


def parse_integer(c: Column) -> Column:
    """The field as BIGINT when it is an integer, else null."""
    return F.when(is_integer(c), F.trim(c).try_cast("bigint"))


def fixed2(c: Column | str) -> Column:
    """A whole number printed with two fixed decimals and no separators."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(38,2)").cast("string")


def round_half_up_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals, as DOUBLE.

    Computed in exact integer arithmetic so the rounding never sees a binary
    fraction: ``(2 * 10^s * |t| + n) div (2 * n)`` is the rounded magnitude.
    Null when ``count`` is 0 or null.
    """
    factor = 10**scale
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(t) * F.lit(2 * factor) + n
    denominator = n * F.lit(2)
    # numerator - (numerator mod denominator) is a multiple of the denominator,
    # so the division below is exact.
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    rounded = F.when(t < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, rounded.cast("double") / F.lit(float(factor)))
