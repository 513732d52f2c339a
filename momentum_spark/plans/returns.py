"""Named queries over price history: as-of lookups, dividends and returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.functions.dates import month_key
from momentum_spark.operators import calendar, returns
from momentum_spark.operators.history import month_bars, month_bars_with_dividends
from momentum_spark.sources.tables import read_table

# Default end anchor of the single-anchor return, and the anchor ranges of
# the monthly panels (firsts of month, both ends included).
DEFAULT_END_ANCHOR = dt.date(2025, 12, 1)
PANEL_FIRST_ANCHOR = dt.date(2020, 1, 1)
PANEL_LAST_ANCHOR = dt.date(2026, 1, 1)
ASOF_FIRST_ANCHOR = dt.date(2019, 2, 1)
FORWARD_FIRST_MONTH = dt.date(2019, 1, 1)
FORWARD_LAST_MONTH = dt.date(2025, 12, 1)

TRAILING_COLUMNS = ["ticker", "start_date", "end_date", "start_close", "end_close", "dividends", "total_return"]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, divs = read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "dividend_events")
    return month_bars_with_dividends(bars, divs)


def trailing_total_return(
    spark: SparkSession, data_dir: str, end_anchor: dt.date = DEFAULT_END_ANCHOR, horizon: int = 12
) -> DataFrame:
    """One-year total return of every stored ticker at one end anchor.

    Missing dividends count as a zero sum.
    """
    return returns.trailing_returns_from_months(
        _history(spark, data_dir), end_anchor, end_anchor, horizon, "zero"
    ).select(*TRAILING_COLUMNS)


def trailing_return_null_dividends(
    spark: SparkSession, data_dir: str, end_anchor: dt.date = DEFAULT_END_ANCHOR, horizon: int = 12
) -> DataFrame:
    """The same return under the strict rule: a window without dividends is NULL."""
    return returns.trailing_returns_from_months(
        _history(spark, data_dir), end_anchor, end_anchor, horizon, "null"
    ).select(*TRAILING_COLUMNS)


def monthly_trailing_returns(
    spark: SparkSession,
    data_dir: str,
    first_anchor: dt.date = PANEL_FIRST_ANCHOR,
    last_anchor: dt.date = PANEL_LAST_ANCHOR,
    horizon: int = 12,
) -> DataFrame:
    """Trailing return of every ticker at every month start with a start bar."""
    panel = returns.trailing_returns_from_months(_history(spark, data_dir), first_anchor, last_anchor, horizon)
    return panel.where(F.col("start_date").isNotNull()).select(
        "ticker", "anchor", "start_date", "end_date", "start_close", "end_close", "dividends", "total_return"
    )


def asof_backward(
    spark: SparkSession, data_dir: str, first_anchor: dt.date = ASOF_FIRST_ANCHOR,
    last_anchor: dt.date = PANEL_LAST_ANCHOR,
) -> DataFrame:
    """Latest bar strictly before each month-start anchor, per ticker."""
    months = month_bars(read_table(spark, data_dir, "daily_bars")).withColumn(
        "div_le_last", F.lit(None).cast("decimal(38,6)")
    ).withColumn("n_le_last", F.lit(None).cast("bigint"))
    return returns.anchored_bars(months, first_anchor, last_anchor, horizon=0).select(
        "ticker", "anchor", "bar_date", "close"
    )


def asof_forward(
    spark: SparkSession, data_dir: str, first_month: dt.date = FORWARD_FIRST_MONTH,
    last_month: dt.date = FORWARD_LAST_MONTH,
) -> DataFrame:
    """First bar in any month after each month, per ticker."""
    months = month_bars(read_table(spark, data_dir, "daily_bars"))
    return calendar.forward_bars(months, first_month, last_month).select("ticker", "month", "bar_date", "close")


def dividends_half_open(
    spark: SparkSession, data_dir: str, first_anchor: dt.date = PANEL_FIRST_ANCHOR,
    last_anchor: dt.date = PANEL_LAST_ANCHOR, horizon: int = 12,
) -> DataFrame:
    """Dividends in (start_date, end_date] of each trailing window; NULL when none."""
    panel = returns.trailing_returns_from_months(
        _history(spark, data_dir), first_anchor, last_anchor, horizon, "null"
    )
    return panel.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "ticker", "anchor", "start_date", "end_date", "dividends"
    )


def dividends_closed(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Dividends in [start_date, end_date] of each last-to-last window; 0 when none."""
    w = returns.study_windows(_history(spark, data_dir), horizon)
    return w.where(F.col("window") == "last_last").select("ticker", "month", "start_date", "end_date", "dividends")


def month_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar of every ticker-month with their closes."""
    m = month_bars(read_table(spark, data_dir, "daily_bars"), with_counts=True)
    return m.select(
        "ticker", "month", "first_date", "first_close", "first_close_adj", "last_date", "last_close",
        "last_close_adj", F.col("bars").cast("bigint").alias("bars"),
    )


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without bars inside each ticker's history."""
    return calendar.month_gaps(month_bars(read_table(spark, data_dir, "daily_bars")))


def month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text keys of every stored trading date."""
    d = read_table(spark, data_dir, "daily_bars").select("snap_date").where(F.col("snap_date").isNotNull()).distinct()
    return d.select(
        "snap_date",
        F.date_format("snap_date", "yyyy-MM-dd").alias("date_text"),
        month_key("snap_date").alias("month_key"),
        F.trunc("snap_date", "month").alias("month_start"),
        month_key(F.add_months("snap_date", -12)).alias("prior_month_key"),
    )


def close_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored close on each (ticker, date) the feed delivered."""
    feed = read_table(spark, data_dir, "quote_feed").select("ticker", "bar_date").distinct()
    stored = (
        read_table(spark, data_dir, "daily_bars")
        .groupBy("ticker", F.col("snap_date").alias("bar_date"))
        .agg(F.max("close").alias("stored_close"))
    )
    return feed.join(stored, ["ticker", "bar_date"], "left").select("ticker", "bar_date", "stored_close")


def _study(spark: SparkSession, data_dir: str, window: str, horizon: int = 12) -> DataFrame:
    # Closes alone decide these returns, so no dividends are read.
    none = {c: F.lit(0) for c in ("div_le_last", "div_lt_last", "div_lt_first")}
    months = month_bars(read_table(spark, data_dir, "daily_bars")).withColumns(none)
    return returns.study_return(months, window, "close", horizon)


def return_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return from the first bar of M-12 to the last bar of M."""
    return _study(spark, data_dir, "first_last")


def return_last_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return from the last bar of M-12 to the last bar of M."""
    return _study(spark, data_dir, "last_last")


def return_next_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return from the first bar after M-12 to the last bar of M."""
    return _study(spark, data_dir, "next_first")


def return_method_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine study returns per ticker and month."""
    return returns.study_returns(_history(spark, data_dir)).select(
        "ticker", "month", "window", "basis", "start_date", "end_date", "total_return"
    )

