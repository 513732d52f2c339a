"""Data frontiers: how far each ticker's stored history reaches.

A ticker's latest date is its newest stored bar.  A basket's frontier is
the oldest latest date among its members that have bars: the last day all
of them have reached, so the last month every member has completed decides
which month the basket can report.  The table-wide frontier does the same
over every stored ticker.

All of these aggregate to one row per ticker first (a hash aggregate with
map-side combining), so only ticker-level rows are shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_dates(bars: DataFrame, with_counts: bool = False) -> DataFrame:
    """(ticker, latest_date[, bars]) over all stored rows, NULL prices included."""
    b = bars.select("ticker", "snap_date").where(F.col("ticker").isNotNull() & F.col("snap_date").isNotNull())
    aggs = [F.max("snap_date").alias("latest_date")]
    if with_counts:
        aggs.append(F.count_distinct("snap_date").alias("bars"))
    return b.groupBy("ticker").agg(*aggs)


def table_frontier(latest: DataFrame) -> DataFrame:
    """One row: frontier, tickers, at_frontier (NULL and zeros when empty)."""
    per_date = latest.groupBy("latest_date").agg(F.count("*").alias("n"))
    return per_date.agg(
        F.min("latest_date").alias("frontier"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tickers"),
        F.coalesce(F.min_by("n", "latest_date"), F.lit(0)).cast("bigint").alias("at_frontier"),
    )


def members(basket_members: DataFrame) -> DataFrame:
    """Distinct (basket_id, ticker) with the lowest ``ord`` of a repeated ticker."""
    return (
        basket_members.select("basket_id", "ord", "ticker")
        .where(F.col("basket_id").isNotNull() & F.col("ticker").isNotNull())
        .groupBy("basket_id", "ticker")
        .agg(F.min("ord").alias("ord"))
    )


def member_latest(member_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Members with their latest stored date (NULL when the ticker has no bars)."""
    return member_rows.join(latest, "ticker", "left")


def basket_frontiers(member_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """(basket_id, frontier, newest, members, members_with_bars) per basket."""
    return (
        member_latest(member_rows, latest)
        .groupBy("basket_id")
        .agg(
            F.min("latest_date").alias("frontier"),
            F.max("latest_date").alias("newest"),
            F.count("*").alias("members"),
            F.count("latest_date").alias("members_with_bars"),
        )
    )


def anchors_of(frontiers: DataFrame, horizon: int = 12) -> DataFrame:
    """Add end_anchor (first of the frontier's month) and start_anchor."""
    return frontiers.withColumn("end_anchor", F.trunc("frontier", "month")).withColumn(
        "start_anchor", F.add_months(F.col("end_anchor"), -horizon)
    )


def frontier_blockers(member_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Members whose latest date equals a frontier that trails the basket's newest."""
    ml = member_latest(member_rows, latest)
    fr = basket_frontiers(member_rows, latest).select("basket_id", "frontier", "newest")
    return (
        ml.join(fr, "basket_id")
        .where((F.col("latest_date") == F.col("frontier")) & (F.col("frontier") < F.col("newest")))
        .select(
            "basket_id",
            "ticker",
            "latest_date",
            "newest",
            F.datediff("newest", "latest_date").cast("int").alias("lag_days"),
        )
    )
