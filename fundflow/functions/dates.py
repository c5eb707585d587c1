"""Calendar expressions: compact dates, weekday names, months and epoch days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Eight digits with a year from 0001 on.
COMPACT_DATE = r"^(?!0000)[0-9]{8}\z"


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to DATE; null unless it is 8 digits naming a real day.

    The calendar has no year 0, so ``0000....`` is never a real day.
    """
    c = col(c)
    return F.when(c.rlike(COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))


def compact_date(c: Column | str) -> Column:
    """DATE to ``yyyyMMdd`` text."""
    return F.date_format(col(c), "yyyyMMdd")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, ``Monday`` ... ``Sunday``."""
    return F.date_format(col(c), "EEEE")


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col(c), "month")


def epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01; independent of the session time zone."""
    return F.unix_date(col(c))


def month_index(c: Column | str) -> Column:
    """Months since year 0, for month arithmetic on month starts."""
    c = col(c)
    return F.year(c) * 12 + F.month(c)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """``'2014-08'`` to the first day of that month and of the next."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + (first.month // 12), first.month % 12 + 1, 1)
    return first, nxt


def in_month(c: Column | str, month: str) -> Column:
    """A range predicate on the date column; Catalyst pushes it into the scan."""
    first, nxt = month_bounds(month)
    c = col(c)
    return (c >= F.lit(first)) & (c < F.lit(nxt))


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "report_date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 1 DAY"))).alias(name)
    )
