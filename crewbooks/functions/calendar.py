"""Calendar helpers: English month names and month ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The English month names, January first; month names are matched ignoring case.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def month_name(date: Column | str) -> Column:
    """Full English month name of a date ('January'); NULL for NULL."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "MMMM")


def month_number(name: Column | str) -> Column:
    """1..12 for an English month name in any case, NULL otherwise."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for i, m in enumerate(MONTH_NAMES, start=1):
        expr = (F.when(n == m.lower(), F.lit(i)) if expr is None
                else expr.when(n == m.lower(), F.lit(i)))
    return expr.otherwise(F.lit(None).cast("int"))


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar month, for range filters that the
    Parquet reader can use to skip data."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def in_range(date: Column | str, start, end) -> Column:
    """Both ends included."""
    d = F.col(date) if isinstance(date, str) else date
    return d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def in_month(date: Column | str, year: int, month: str) -> Column:
    """Dates in the named month (any case) of ``year``, as a range
    predicate on the bare column, so Parquet statistics can skip data
    (wrapping the column in functions would hide it from the reader)."""
    names = [m.lower() for m in MONTH_NAMES]
    if month is None or month.lower() not in names:
        raise ValueError(f"not an English month name: {month!r}")
    first, last = month_range(year, names.index(month.lower()) + 1)
    return in_range(date, first, last)
