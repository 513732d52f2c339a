"""Named queries over the snapshot history and the stored performance pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.functions.dates import utc_clock
from momentum_spark.functions.symbols import performance_url as page_url
from momentum_spark.operators import frontier as fr
from momentum_spark.operators import pages, ranking, snapshots
from momentum_spark.plans.ranking import with_descriptions
from momentum_spark.sources.tables import read_table

DEFAULT_CHANGE_DAY = dt.date(2026, 7, 10)
DEFAULT_STAMP_TS = "2026-07-10 17:00:00.750"


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent recorded return of each fund."""
    return snapshots.latest_readings(read_table(spark, data_dir, "return_snapshots"))


def snapshot_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading that differs from the fund's previous reading."""
    return snapshots.change_points(read_table(spark, data_dir, "return_snapshots"))


def snapshot_changed(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_CHANGE_DAY) -> DataFrame:
    """Each fund's reading on ``day`` against its latest earlier reading."""
    current, stored = snapshots.readings_on_day(read_table(spark, data_dir, "return_snapshots"), day)
    return snapshots.compare_readings(current.withColumnRenamed("return", "current_return"), stored)


def tracked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of funds held in some basket, repeats kept."""
    tracked = read_table(spark, data_dir, "basket_members").select(F.col("ticker").alias("etf"))
    return read_table(spark, data_dir, "return_snapshots").join(tracked, "etf", "left_semi")


def extract_trailing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published one-year return of every stored page, with a parse flag."""
    return pages.page_readings(read_table(spark, data_dir, "performance_pages")).select(
        "page_id", "one_year_raw", "parse_ok"
    )


def performance_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked ticker's page address and how many stored pages carry it."""
    tickers = read_table(spark, data_dir, "basket_members").select("ticker").where(F.col("ticker").isNotNull()).distinct()
    counts = read_table(spark, data_dir, "performance_pages").groupBy("url").agg(F.count("*").alias("pages"))
    return (
        tickers.withColumn("url", page_url("ticker"))
        .join(counts, "url", "left")
        .select("ticker", "url", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"))
    )


def current_readings(spark: SparkSession, data_dir: str, before=None) -> DataFrame:
    """(ticker, one_year_raw) of every distinct tracked ticker from its latest page."""
    tickers = read_table(spark, data_dir, "basket_members").select("ticker").where(F.col("ticker").isNotNull()).distinct()
    latest = pages.latest_reading_per_url(pages.page_readings(read_table(spark, data_dir, "performance_pages")), before)
    return pages.member_readings(tickers, latest).select("ticker", "one_year_raw")


def stamp_snapshot(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_STAMP_TS) -> DataFrame:
    """Current readings as snapshot rows stamped with one run time."""
    return snapshots.stamp(current_readings(spark, data_dir), run_ts)


def page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows rebuilt from every parsed page of a tracked fund."""
    tickers = read_table(spark, data_dir, "basket_members").select("ticker").where(F.col("ticker").isNotNull()).distinct()
    urls = tickers.select(F.col("ticker").alias("etf"), page_url("ticker").alias("url"))
    readings = pages.page_readings(read_table(spark, data_dir, "performance_pages")).where("parse_ok")
    return readings.join(urls, "url").select(
        "etf",
        F.date_trunc("second", utc_clock("fetched_at")).cast("timestamp_ntz").alias("pull_timestamp"),
        F.col("one_year_raw").alias("return"),
    )


def member_page_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket: members ranked by their latest page's one-year return."""
    member_rows = fr.members(read_table(spark, data_dir, "basket_members"))
    latest = pages.latest_reading_per_url(pages.page_readings(read_table(spark, data_dir, "performance_pages")))
    ranked = ranking.rank_members(pages.member_readings(member_rows, latest), "one_year_raw")
    return with_descriptions(ranked, read_table(spark, data_dir, "fund_names")).select(
        "basket_id", "rank", "ticker", "symbol", "description", "one_year_raw", "is_leader"
    )
