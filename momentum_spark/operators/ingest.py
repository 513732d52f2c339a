"""Loading the landed quote feed into stored prices and dividends.

A run reads the landed feed with its declared schema and:

1. drops bars that cannot be stored (any NULL price or volume) into a
   quarantine,
2. keeps bars dated on or after the stored data frontier minus a look-back
   (seven days), so the overlap between consecutive downloads is re-read
   but old history is not,
3. rounds prices (and dividends) to cents on the exact binary value,
4. merges insert-only: a (ticker, date) key that is already stored never
   changes; among new candidates the earliest download wins, then the
   smallest values.

Every feed bar is downloaded many times (once per basket holding the fund,
on several days), so the merge aggregates candidates per key *before* it
joins them with the stored keys.  The aggregate is a ``min`` of a struct,
which Spark combines partially on the map side: a fund downloaded by many
baskets collapses to one row per bar date inside each task, before any
shuffle.  Exact repeated rows need no separate de-duplication for that
reason.  The stored side of the anti-join is cut down to the look-back
dates, a filter that reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from momentum_spark.functions.rounding import round_cents_exact
from momentum_spark.operators import frontier as fr

# Days of overlap re-read below the data frontier on every run.
LOOKBACK_DAYS = 7

FEED_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = ("ticker", "snap_date", "open", "high", "low", "close", "close_adj", "volume")
BAR_VALUES = ("open", "high", "low", "close", "close_adj", "volume")


def storable(feed: DataFrame) -> Column:
    """True for a feed bar with every price and the volume present."""
    cond = F.lit(True)
    for c in (*FEED_PRICE_COLUMNS, "volume"):
        cond = cond & F.col(c).isNotNull()
    return cond


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Storable feed rows, one per (pull_id, bar_date).

    Rows sharing (pull_id, bar_date) are exact copies (a download landed
    twice), so keeping one per key equals a full ``distinct`` while hashing
    two columns instead of eleven.
    """
    return feed.where(storable(feed)).dropDuplicates(["pull_id", "bar_date"])


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be stored: some price or the volume is NULL."""
    return feed.where(~storable(feed))


def stored_frontier(bars: DataFrame) -> DataFrame:
    """One row, one column ``frontier``: the oldest of the tickers' newest dates."""
    return fr.table_frontier(fr.latest_dates(bars)).select("frontier")


def lookback_start(frontier: dt.date | None, days: int = LOOKBACK_DAYS) -> dt.date | None:
    """First bar date a run re-reads, or None (read everything) without a frontier."""
    return None if frontier is None else frontier - dt.timedelta(days=days)


def in_lookback(date_col: str, start: dt.date | Column | None) -> Column:
    """Filter for dates on or after ``start``; everything passes when it is None.

    A date literal reaches the Parquet scan as a pushed filter, so callers
    pass the collected frontier (one value) rather than a subquery.
    """
    if start is None:
        return F.lit(True)
    if isinstance(start, Column):
        return start.isNull() | (F.col(date_col) >= start)
    return F.col(date_col) >= F.lit(start)


def round_feed_prices(feed: DataFrame) -> DataFrame:
    """The five feed prices rounded to cents on their exact binary value."""
    return feed.select(
        *[round_cents_exact(c).alias(c) if c in FEED_PRICE_COLUMNS else F.col(c) for c in feed.columns]
    )


def feed_bars(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows in the stored bar layout (``adj_close`` as ``close_adj``)."""
    return feed.select(
        "ticker",
        F.col("bar_date").alias("snap_date"),
        "open",
        "high",
        "low",
        "close",
        F.col("adj_close").alias("close_adj"),
        "volume",
        *keep,
    )


def feed_dividends(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dividend rows of the feed: payments above zero, rounded to cents after the test."""
    return feed.where(F.col("dividends") > 0).select(
        "ticker",
        F.col("bar_date").alias("snap_date"),
        round_cents_exact("dividends").alias("amount"),
        *keep,
    )


def staged_bars(feed: DataFrame, start: dt.date | None, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """A run's accepted bars in the look-back, rounded, in the stored layout.

    ``distinct=False`` skips the per-download de-duplication where the
    consumer is an aggregate that copies cannot change.
    """
    rows = feed.where(storable(feed) & in_lookback("bar_date", start))
    if distinct:
        rows = rows.dropDuplicates(["pull_id", "bar_date"])
    return feed_bars(round_feed_prices(rows), keep)


def staged_dividends(feed: DataFrame, start: dt.date | None, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dividends of a run's accepted feed rows in the look-back."""
    rows = feed.where(storable(feed) & in_lookback("bar_date", start))
    if distinct:
        rows = rows.dropDuplicates(["pull_id", "bar_date"])
    return feed_dividends(rows, keep)


def new_keys_only(candidates: DataFrame, stored: DataFrame, start: dt.date | None) -> DataFrame:
    """Candidates whose (ticker, snap_date) is not stored.

    Only stored keys inside the look-back can match, so the stored side is
    read as two columns with the date filter pushed into the scan.
    """
    keys = stored.select("ticker", "snap_date").where(in_lookback("snap_date", start))
    return candidates.join(keys, ["ticker", "snap_date"], "left_anti")


def first_bar_per_key(staged: DataFrame) -> DataFrame:
    """One candidate bar per (ticker, snap_date): earliest pulled_at, then smallest values.

    ``staged`` holds bars in the stored layout plus ``pulled_at``; rows
    with a NULL ticker or date are never candidates.
    """
    keyed = staged.where(F.col("ticker").isNotNull() & F.col("snap_date").isNotNull())
    best = keyed.groupBy("ticker", "snap_date").agg(F.min(F.struct("pulled_at", *BAR_VALUES)).alias("b"))
    return best.select("ticker", "snap_date", *[f"b.{c}" for c in BAR_VALUES])


def first_dividend_per_key(staged: DataFrame) -> DataFrame:
    """One candidate dividend per key: earliest pulled_at, then smallest amount."""
    keyed = staged.where(F.col("ticker").isNotNull() & F.col("snap_date").isNotNull())
    best = keyed.groupBy("ticker", "snap_date").agg(F.min(F.struct("pulled_at", "amount")).alias("b"))
    return best.select("ticker", "snap_date", "b.amount")


def insert_only_bars(feed: DataFrame, bars: DataFrame, start: dt.date | None) -> DataFrame:
    """Bars the insert-only merge adds: one per new key, earliest download first.

    Ties on ``pulled_at`` go to the smallest (open, high, low, close,
    close_adj, volume).
    """
    staged = staged_bars(feed, start, distinct=False, keep=("pulled_at",))
    return new_keys_only(first_bar_per_key(staged), bars, start)


def insert_only_dividends(feed: DataFrame, dividends: DataFrame, start: dt.date | None) -> DataFrame:
    """Dividends the insert-only merge adds: earliest download, then smallest amount."""
    staged = staged_dividends(feed, start, distinct=False, keep=("pulled_at",))
    return new_keys_only(first_dividend_per_key(staged), dividends, start)


def frontier_moves(member_rows: DataFrame, latest_before: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per basket: frontier before and after inserting bars, and whether its month changed.

    The newest date per ticker after the merge is the later of the stored
    one and the newest inserted one, so the stored table is not re-read.
    """
    latest_added = inserted.groupBy("ticker").agg(F.max("snap_date").alias("latest_date"))
    latest_after = latest_before.unionByName(latest_added).groupBy("ticker").agg(
        F.max("latest_date").alias("latest_date")
    )
    old = fr.basket_frontiers(member_rows, latest_before).select("basket_id", F.col("frontier").alias("old_frontier"))
    new = fr.basket_frontiers(member_rows, latest_after).select("basket_id", F.col("frontier").alias("new_frontier"))
    rolled = (
        F.col("old_frontier").isNotNull()
        & F.col("new_frontier").isNotNull()
        & (F.trunc("old_frontier", "month") != F.trunc("new_frontier", "month"))
    )
    return old.join(new, "basket_id").select("basket_id", "old_frontier", "new_frontier", rolled.alias("rolled"))


def revised_bars(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored bars that some download delivered with a different rounded close.

    Feed rows are first reduced to (ticker, bar_date, rounded close) with a
    download count, a partial aggregate, so only distinct values meet the
    stored rows in the join.  After de-duplication per (pull_id, bar_date)
    every row of a (ticker, bar_date) belongs to a different download.
    """
    # Only feed rows up to the newest stored bar can match: that date reaches the feed's scan as a filter.
    newest = bars.agg(F.max("snap_date")).first()[0]
    feed = feed.where(F.col("bar_date") <= F.lit(newest).cast("date"))
    accepted = accepted_rows(feed).select("ticker", "bar_date", round_cents_exact("close").alias("feed_close"))
    values = accepted.groupBy("ticker", "bar_date", "feed_close").agg(F.count("*").alias("n"))
    # In turn, the first such feed date reaches the price scan.
    lo = feed.where(storable(feed)).agg(F.min("bar_date")).first()[0]
    stored = (
        bars.where(F.col("close").isNotNull() & (F.lit(lo).isNull() | (F.col("snap_date") >= F.lit(lo))))
        .groupBy("ticker", "snap_date")
        .agg(F.max("close").alias("stored_close"))
        .withColumnRenamed("snap_date", "bar_date")
    )
    return (
        values.join(stored, ["ticker", "bar_date"])
        .where(F.col("feed_close") != F.col("stored_close"))
        .groupBy("ticker", "bar_date")
        .agg(
            F.max("stored_close").alias("stored_close"),
            F.sum("n").cast("bigint").alias("downloads"),
            F.max(F.abs(F.col("feed_close") - F.col("stored_close"))).alias("max_abs_diff"),
        )
    )
