"""Month arithmetic on date columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_index(c: Column | str) -> Column:
    """Months since year 0, so that month offsets become integer offsets."""
    d = _col(c)
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


def month_key(c: Column | str) -> Column:
    """The ``yyyy-MM`` key of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def date_lit(d: dt.date | str | Column) -> Column:
    """A date literal from a ``date``, an ISO string or a column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def wall_clock(t: dt.datetime | str | Column) -> Column:
    """A timestamp without zone from a naive ``datetime``, ISO text or column.

    Text goes through a cast, never through the Python process's zone.
    """
    if isinstance(t, Column):
        return t
    if isinstance(t, dt.datetime):
        t = t.isoformat(sep=" ")
    return F.lit(t).cast("timestamp_ntz")


def utc_clock(t: Column | str) -> Column:
    """The UTC wall-clock time of an instant, without zone and whatever the session's zone is."""
    seconds = F.unix_micros(_col(t)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
