"""Performance pages: per-page readings and the current reading of each fund.

Pages are parsed where they are read (a narrow projection), so the large
HTML column never crosses a shuffle: only (url, fetched_at, page_id,
reading) rows move to the per-url aggregate and the join with members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momentum_spark.functions.dates import utc_clock, wall_clock
from momentum_spark.functions.pages import one_year_raw
from momentum_spark.functions.symbols import performance_url


def page_readings(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, one_year_raw, parse_ok) for every page."""
    raw = one_year_raw(F.col("html"))
    return pages.select(
        "page_id", "url", "fetched_at", raw.alias("one_year_raw"), raw.isNotNull().alias("parse_ok")
    )


def latest_reading_per_url(readings: DataFrame, before: dt.datetime | Column | None = None) -> DataFrame:
    """The reading of each url's latest fetch (ties: larger page_id).

    With ``before`` (a wall-clock time in UTC, without zone), only fetches
    strictly earlier than it count.  The latest page is chosen whether or
    not it parses.
    """
    r = readings
    if before is not None:
        r = r.where(utc_clock("fetched_at") < wall_clock(before))
    key = F.struct("fetched_at", "page_id")
    return r.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "one_year_raw", "parse_ok"), key).alias("p")
    ).select("url", "p.page_id", "p.fetched_at", "p.one_year_raw", "p.parse_ok")


def member_readings(member_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Members with their url and current reading (NULL when no page matches)."""
    return member_rows.withColumn("url", performance_url("ticker")).join(
        latest.select("url", "one_year_raw"), "url", "left"
    )
