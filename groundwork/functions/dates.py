"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end`` (end minus start); NULL if either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def day_of(ts) -> Column:
    """Calendar date of a timestamp without time zone."""
    return F.to_date(_col(ts))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def year_start(d) -> Column:
    return F.trunc(_col(d), "year")


def ntz_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Built from the calendar fields, so no session time zone (and no daylight
    saving shift) is involved.
    """
    c = _col(c)
    return (F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long"))
