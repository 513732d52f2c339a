"""One-year return kernels.

Trailing total return (the momentum rule's measure)
    For an end anchor E (a first of month) and start anchor S = E minus
    ``horizon`` months, the end bar is the ticker's latest bar strictly
    before E and the start bar its latest bar strictly before S, however
    old.  Dividends dated in (start_date, end_date] reduce the start price:
    ``(end_close / (start_close - dividends) - 1) * 100``.

Study returns
    End on the last bar of month M and start, a year earlier, on the first
    bar of M-12 (``first_last``), the last bar of M-12 (``last_last``) or
    the first bar of any month after M-12 (``next_first``), on close,
    adjusted close, or close with dividends in [start_date, end_date].

How the as-of lookups are planned
    Both kernels start from :func:`history.month_bars_with_dividends`, one
    row per ticker and month that holds bars.  The latest bar strictly
    before anchor E is the last bar of the latest month with bars before
    E's month, so each month row answers a contiguous run of anchors: from
    the month after it up to the next month that holds bars.  Exploding
    that run gives one row per (ticker, anchor) with no quadratic pairing,
    and the start bar is found with a window frame of exactly ``-horizon``
    months on the anchor's month index.  All steps stay inside the
    ticker partitioning, so the whole kernel costs one shuffle of
    ticker-month rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import date_lit, month_index
from momentum_spark.operators.history import month_bars_with_dividends

MISSING_DIVIDENDS = ("zero", "null")


def _ratio_return(end: Column, start: Column) -> Column:
    """``(end / start - 1) * 100``; NULL for a NULL input or a zero divisor."""
    return (F.try_divide(end, start) - F.lit(1.0)) * F.lit(100.0)


def total_return(end: Column, start: Column, dividends: Column) -> Column:
    """Percentage return between two closes; dividends reduce the start price."""
    return _ratio_return(end, start - dividends)


def anchored_bars(
    months: DataFrame,
    lo: dt.date | str | Column | None = None,
    hi: dt.date | str | Column | None = None,
    horizon: int = 12,
) -> DataFrame:
    """As-of bars per (ticker, anchor) from month rows with dividend sums.

    With ``lo`` and ``hi`` (firsts of month) every ticker gets one row for
    each anchor from ``lo - horizon`` to ``hi``, NULL where no earlier bar
    exists.  Without them each ticker gets the anchors from the month after
    its first bar through the month after its last bar.

    Columns: ticker, anchor, anchor_idx, bar_date, close, close_adj,
    div_le (running dividend sum on or before bar_date), n_le.
    """
    by_month = Window.partitionBy("ticker").orderBy("month")
    m = months.select(
        "ticker",
        "month",
        "last_date",
        "last_close",
        "last_close_adj",
        "div_le_last",
        "n_le_last",
        F.lead("month").over(by_month).alias("next_month"),
        F.lag("month").over(by_month).alias("prev_month"),
    )
    after = F.add_months(F.col("month"), 1)
    if lo is None:
        seq_start = after
        seq_end = F.coalesce(F.col("next_month"), after)
    else:
        low = F.add_months(date_lit(lo), -horizon)
        high = date_lit(hi if hi is not None else lo)
        seq_start = F.when(F.col("prev_month").isNull(), low).otherwise(F.greatest(after, low))
        seq_end = F.least(F.coalesce(F.col("next_month"), high), high)
    anchors = F.when(
        seq_start <= seq_end, F.sequence(seq_start, seq_end, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))
    has_bar = F.col("anchor") > F.col("month")
    return (
        m.select("*", F.explode(anchors).alias("anchor"))
        .select(
            "ticker",
            "anchor",
            month_index("anchor").alias("anchor_idx"),
            F.when(has_bar, F.col("last_date")).alias("bar_date"),
            F.when(has_bar, F.col("last_close")).alias("close"),
            F.when(has_bar, F.col("last_close_adj")).alias("close_adj"),
            F.when(has_bar, F.col("div_le_last")).alias("div_le"),
            F.when(has_bar, F.col("n_le_last")).alias("n_le"),
        )
    )


def trailing_returns_from_months(
    months: DataFrame,
    lo: dt.date | str | Column | None = None,
    hi: dt.date | str | Column | None = None,
    horizon: int = 12,
    missing_dividends: str = "zero",
) -> DataFrame:
    """Trailing total return per (ticker, anchor); see the module docstring.

    ``missing_dividends="zero"`` treats a window without dividend rows as a
    zero sum; ``"null"`` makes such a window, and so its return, NULL.
    Columns: ticker, anchor, start_date, end_date, start_close, end_close,
    dividends, total_return.
    """
    if missing_dividends not in MISSING_DIVIDENDS:
        raise ValueError(f"missing_dividends must be one of {MISSING_DIVIDENDS}")
    panel = anchored_bars(months, lo, hi, horizon)
    year_back = Window.partitionBy("ticker").orderBy("anchor_idx").rangeBetween(-horizon, -horizon)
    start = F.first(F.struct("bar_date", "close", "div_le", "n_le")).over(year_back)
    out = panel.select(
        "ticker",
        "anchor",
        F.col("bar_date").alias("end_date"),
        F.col("close").alias("end_close"),
        F.col("div_le").alias("end_div"),
        F.col("n_le").alias("end_n"),
        start.alias("s"),
    )
    if lo is not None:
        out = out.where(F.col("anchor").between(date_lit(lo), date_lit(hi if hi is not None else lo)))
    start_date = F.col("s.bar_date")
    window_sum = (F.col("end_div") - F.col("s.div_le")).cast("double")
    window_rows = F.col("end_n") - F.col("s.n_le")
    if missing_dividends == "zero":
        dividends = F.when(start_date.isNull() | F.col("end_date").isNull(), F.lit(None)).otherwise(window_sum)
    else:
        dividends = F.when(window_rows > 0, window_sum)
    return out.select(
        "ticker",
        "anchor",
        start_date.alias("start_date"),
        "end_date",
        F.col("s.close").alias("start_close"),
        "end_close",
        dividends.alias("dividends"),
    ).withColumn(
        "total_return", total_return(F.col("end_close"), F.col("start_close"), F.col("dividends"))
    )


def trailing_returns(
    bars: DataFrame,
    dividends: DataFrame,
    lo: dt.date | str | Column | None = None,
    hi: dt.date | str | Column | None = None,
    horizon: int = 12,
    missing_dividends: str = "zero",
) -> DataFrame:
    """Trailing total return per (ticker, anchor) from bars and dividends."""
    return trailing_returns_from_months(
        month_bars_with_dividends(bars, dividends), lo, hi, horizon, missing_dividends
    )


# Study windows and price bases in their tie-break order.
STUDY_WINDOWS = ("first_last", "last_last", "next_first")
STUDY_BASES = ("close", "close_adj", "close_dividends")


def study_windows(months: DataFrame, horizon: int = 12) -> DataFrame:
    """Start and end bars of the three study windows per (ticker, month).

    One row per ticker and month M holding a bar whose month M-horizon also
    holds a bar.  Dividend sums are over [start_date, end_date].
    """
    back = Window.partitionBy("ticker").orderBy("month_idx").rangeBetween(-horizon, -horizon)
    after_back = Window.partitionBy("ticker").orderBy("month_idx").rangeBetween(-horizon + 1, 0)
    prior = F.first(F.struct("first_date", "first_close", "first_close_adj", "div_lt_first",
                             "last_date", "last_close", "last_close_adj", "div_lt_last")).over(back)
    following = F.first(F.struct("first_date", "first_close", "first_close_adj", "div_lt_first")).over(after_back)
    w = months.select("*", prior.alias("p"), following.alias("f")).where(F.col("p").isNotNull())

    def window_row(name: str, date: str, close: str, close_adj: str, div_lt: str) -> Column:
        return F.struct(
            F.lit(name).alias("window"),
            F.col(date).alias("start_date"),
            F.col(close).alias("start_close"),
            F.col(close_adj).alias("start_close_adj"),
            (F.col("div_le_last") - F.col(div_lt)).cast("double").alias("dividends"),
        )

    rows = F.array(
        window_row("first_last", "p.first_date", "p.first_close", "p.first_close_adj", "p.div_lt_first"),
        window_row("last_last", "p.last_date", "p.last_close", "p.last_close_adj", "p.div_lt_last"),
        window_row("next_first", "f.first_date", "f.first_close", "f.first_close_adj", "f.div_lt_first"),
    )
    return w.select(
        "ticker",
        "month",
        F.col("last_date").alias("end_date"),
        F.col("last_close").alias("end_close"),
        F.col("last_close_adj").alias("end_close_adj"),
        F.explode(rows).alias("x"),
    ).select("ticker", "month", "x.window", "x.start_date", "end_date", "x.start_close", "end_close",
             "x.start_close_adj", "end_close_adj", "x.dividends")


def study_returns(months: DataFrame, horizon: int = 12) -> DataFrame:
    """All nine study returns: one row per ticker, month, window and basis."""
    w = study_windows(months, horizon)
    bases = F.array(
        F.struct(F.lit("close").alias("basis"), _ratio_return(F.col("end_close"), F.col("start_close")).alias("r")),
        F.struct(F.lit("close_adj").alias("basis"),
                 _ratio_return(F.col("end_close_adj"), F.col("start_close_adj")).alias("r")),
        F.struct(F.lit("close_dividends").alias("basis"),
                 _ratio_return(F.col("end_close"), F.col("start_close") - F.col("dividends")).alias("r")),
    )
    return w.select("ticker", "month", "window", "start_date", "end_date", F.explode(bases).alias("b")).select(
        "ticker", "month", "window", F.col("b.basis").alias("basis"), "start_date", "end_date",
        F.col("b.r").alias("total_return"),
    )


def study_return(months: DataFrame, window: str, basis: str = "close", horizon: int = 12) -> DataFrame:
    """One study definition: (ticker, month, start_date, end_date, total_return)."""
    return (
        study_returns(months, horizon)
        .where((F.col("window") == window) & (F.col("basis") == basis))
        .select("ticker", "month", "start_date", "end_date", "total_return")
    )
