"""The day-by-day replay of the scheduled refresh over the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.operators import frontier as fr
from momentum_spark.operators import replay
from momentum_spark.operators.history import month_bars_with_dividends
from momentum_spark.operators.ranking import member_returns, rank_members
from momentum_spark.operators.returns import trailing_returns_from_months
from momentum_spark.plans.ranking import RANKED_COLUMNS, month_bounds
from momentum_spark.sources.tables import read_table

REPLAY_COLUMNS = ["run_day", "basket_id", "report_month", *RANKED_COLUMNS[1:]]


def replay_reports(bars: DataFrame, dividends: DataFrame, basket_members: DataFrame, feed: DataFrame,
                   horizon: int = 12) -> DataFrame:
    """Report rows of every daily run, ranked on what had arrived by the run's day."""
    fed = replay.run_days(feed)
    grid = replay.latest_grid(fed, bars)
    gates = replay.daily_gates(grid)
    new_bars, new_divs = replay.replayed_inserts(fed, gates, bars, dividends)
    member_rows = fr.members(basket_members)
    rollovers = replay.basket_rollovers(member_rows, grid).select("run_day", "basket_id", "report_month").checkpoint(eager=True)
    reporting = member_rows.join(rollovers, "basket_id")
    reported = reporting.select("ticker", "run_day").distinct()
    edges = replay.month_edges(new_bars.withColumnRenamed("run_day", "arrived"), "arrived")
    seen_bars = replay.as_arrived(replay.month_edges(bars), edges, reported)
    paid = new_divs.withColumnRenamed("run_day", "arrived")
    seen_divs = replay.as_arrived(dividends.select("ticker", "snap_date", "amount"), paid, reported)
    lo, hi = month_bounds(rollovers, "report_month")
    panel = trailing_returns_from_months(month_bars_with_dividends(seen_bars, seen_divs), lo, hi, horizon)
    anchored = reporting.withColumn("end_anchor", F.col("report_month")).withColumn("ticker", replay.at_run_day())
    ranked = rank_members(member_returns(anchored, panel), "total_return", ("basket_id", "run_day"))
    return ranked.withColumn("ticker", replay.ticker_of("ticker")).select(*REPLAY_COLUMNS)


def daily_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports each daily run over the landed feed would have sent, by run day."""
    bars, divs, members, feed = (
        read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members", "quote_feed")
    )
    return replay_reports(bars, divs, members, feed)


def replay_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run day's starting data frontier and look-back start."""
    bars, feed = read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "quote_feed")
    return replay.daily_gates(replay.latest_grid(replay.run_days(feed), bars)).where(F.col("run_day").isNotNull())


def frontier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket's frontier after every daily run and how many days it trails the run.

    ``stale_days`` counts calendar days from the frontier to the run day: a
    basket whose slowest member stops updating shows a growing gap, which is
    how long its next monthly report will wait.
    """
    bars, members, feed = (read_table(spark, data_dir, t) for t in ("daily_bars", "basket_members", "quote_feed"))
    grid = replay.latest_grid(replay.run_days(feed), bars)
    days = replay.basket_frontier_days(fr.members(members), grid)
    return days.where(F.col("run_day").isNotNull()).select(
        "run_day", "basket_id", F.col("new_frontier").alias("frontier"),
        F.datediff("run_day", "new_frontier").alias("stale_days"),
    )
