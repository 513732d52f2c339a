"""Named queries about how far stored history reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.operators import frontier as fr
from momentum_spark.sources.tables import read_table


def latest_date_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored trading date and number of distinct dates per ticker."""
    bars = read_table(spark, data_dir, "daily_bars")
    return fr.latest_dates(bars, with_counts=True).select(
        "ticker", "latest_date", F.col("bars").cast("bigint").alias("bars")
    )


def data_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest latest date over every stored ticker, with ticker counts."""
    bars = read_table(spark, data_dir, "daily_bars")
    return fr.table_frontier(fr.latest_dates(bars))


def basket_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket: the oldest latest date among its members that have bars."""
    bars, members = read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "basket_members")
    return fr.basket_frontiers(fr.members(members), fr.latest_dates(bars)).select(
        "basket_id", "frontier", "members", "members_with_bars"
    )


def frontier_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale members holding a basket's frontier back behind its newest member."""
    bars, members = read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "basket_members")
    return fr.frontier_blockers(fr.members(members), fr.latest_dates(bars))


def return_anchors(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Per basket with a frontier: the end and start anchors of its return."""
    bars, members = read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "basket_members")
    frontiers = fr.basket_frontiers(fr.members(members), fr.latest_dates(bars)).where(F.col("frontier").isNotNull())
    return fr.anchors_of(frontiers, horizon).select("basket_id", "frontier", "end_anchor", "start_anchor")


def short_history_funds(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Members with no bar before their basket's start anchor, so a NULL return."""
    bars, members = read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "basket_members")
    member_rows = fr.members(members)
    firsts = bars.groupBy("ticker").agg(F.min("snap_date").alias("first_date"), F.max("snap_date").alias("latest_date"))
    anchors = fr.anchors_of(
        fr.basket_frontiers(member_rows, firsts.select("ticker", "latest_date")).where(F.col("frontier").isNotNull()),
        horizon,
    ).select("basket_id", "start_anchor")
    return (
        member_rows.join(anchors, "basket_id")
        .join(firsts, "ticker", "left")
        .where(F.col("first_date").isNull() | (F.col("first_date") >= F.col("start_anchor")))
        .select("basket_id", "ticker", "first_date", "start_anchor")
    )
