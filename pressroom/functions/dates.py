"""Date expressions for the feeds' text dates.

The feeds carry dates as text in four shapes. The warehouse reads the dashed and slashed
day-month-year shapes day first; the readable extracts read them month first whenever that
gives a valid date. Both rules insist on a four-digit year and two-digit day and month, and
both reject impossible dates such as 31-02-2024 instead of raising.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.functions.text import _col

# Date that stands for "unreadable" in the warehouse, so that such rows are kept.
SENTINEL_DATE = _dt.date(1900, 1, 1)

# Accepted shapes: (strict pattern, Spark datetime format).
YEAR_FIRST = [
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]
DAY_FIRST = [
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]
MONTH_FIRST = [
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "MM-dd-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
]


def _shaped(c: Column, shapes) -> list[Column]:
    return [F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for pattern, fmt in shapes]


def parse_shapes(c: Column | str, shapes) -> Column:
    """The first shape that matches and gives a real date, else NULL."""
    return F.coalesce(*_shaped(_col(c), shapes))


def warehouse_date(c: Column | str, sentinel: bool = True) -> Column:
    """Day-first rule of the warehouse; unreadable text or NULL gives 1900-01-01."""
    parsed = parse_shapes(c, YEAR_FIRST + DAY_FIRST)
    return F.coalesce(parsed, F.lit(SENTINEL_DATE)) if sentinel else parsed


def mixed_date(c: Column | str) -> Column:
    """Month-first rule of the extracts: year first, else month first when valid, else day first."""
    return parse_shapes(c, YEAR_FIRST + MONTH_FIRST + DAY_FIRST)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
