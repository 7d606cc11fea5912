"""Date parsing and delivery lead times as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(c: Column | str) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; null when they are not a real date.

    A trailing time part (``2025-03-04T10:15:00``) is dropped with the rest.
    """
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def mdy_date(c: Column | str) -> Column:
    """Month/day/two-digit year, with or without leading zeros; years are 2000 + yy.

    Impossible dates such as ``02/30/25`` and any other layout give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), F.try_to_date(c, "M/d/yy"))


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


# Supplier lead time in calendar days by quantity band: up to 10 units
# ships the same day, up to 100 the next day, up to 1000 in four days,
# and anything larger in seven.
LEAD_TIME_BANDS = ((10, 0), (100, 1), (1000, 4))
LEAD_TIME_ABOVE = 7


def lead_days(quantity: Column | str) -> Column:
    """Lead time in days for a positive quantity; null for null or non-positive quantities."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    expr = F.lit(LEAD_TIME_ABOVE)
    for upper, days in reversed(LEAD_TIME_BANDS):
        expr = F.when(q <= upper, F.lit(days)).otherwise(expr)
    return F.when(q > 0, expr).cast("int")


def lead_days_of(quantity: int) -> int:
    """``lead_days`` of one positive number."""
    return next((days for upper, days in LEAD_TIME_BANDS if quantity <= upper), LEAD_TIME_ABOVE)


def delivery_date(as_of: Column | str, quantity: Column | str) -> Column:
    """``as_of`` plus the lead time of ``quantity``; null when either is unusable."""
    d = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.date_add(d, lead_days(quantity))
