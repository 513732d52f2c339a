"""Replaying the scheduled refresh day by day, without a loop over days.

Each download day of the landed feed is one run.  Run ``d`` accepts the
storable feed rows pulled that day, gated by the data frontier that earlier
runs left (``F0(d) - 7 days``), inserts new keys only, and reports every
basket whose frontier moved into another month during that run.

Running the refresh once per day would cost one pass over the stored
tables per day.  The replay instead computes the same sequence directly:

* A ticker's newest date after run ``d`` is the later of its stored newest
  date and the newest bar date it was fed on or before ``d``.  The gate can
  never change that maximum for a stored ticker: a gated-out bar is older than
  ``F0(d) - 7``, and every stored ticker has already reached ``F0(d)``.
* A ticker that is not stored yet counts from the first day on which a bar of it
  passes the gate.  Such tickers can move later gates, so they are settled by
  repetition; without any, there is none.
* So each ticker gets one row per run day, built by exploding the run days
  inside its own partition: its newest date before and after the run, as
  running maxima.  ``F0(d)`` is a per-day ``min`` over those rows, and a
  basket's frontier before and after each run is a per-(basket, day) ``min``
  over its members' rows.
* Feed rows are gated with their day's ``F0``; the first candidate of
  each new key (earliest download, then smallest values) is inserted.

The grid has one row per ticker and run day.  That grows with the tickers
and the calendar, well below the feed's one row per bar per download.
Each report is ranked on what had arrived by its run day: the first and last bar
of every month and arrival day are kept, and each reported fund gets a copy of
them for each day that reports it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import utc_clock
from momentum_spark.operators import frontier as fr
from momentum_spark.operators import ingest
from momentum_spark.session import checkpoint_root


def run_days(feed: DataFrame) -> DataFrame:
    """Storable feed rows with the day (UTC) of their download as ``run_day``."""
    return feed.where(ingest.storable(feed)).withColumn("run_day", F.to_date(utc_clock("pulled_at")))


def latest_grid(fed: DataFrame, bars: DataFrame, lookback_days: int = ingest.LOOKBACK_DAYS) -> DataFrame:
    """(ticker, run_day, latest_before, latest_after) for every run day and ticker that is or gets stored."""
    # Read several times below, so both are materialised in the shared checkpoint folder.
    checkpoint_root(fed.sparkSession)
    day_max = fed.groupBy("ticker", "run_day").agg(F.max("bar_date").alias("day_max")).checkpoint(eager=True)
    stored = fr.latest_dates(bars).checkpoint(eager=True)
    runs = day_max.select("run_day").distinct()
    known = day_max.join(stored, "ticker", "left_semi")
    unknown = day_max.join(stored, "ticker", "left_anti")
    grid = _running_latest(known, stored, runs)
    if unknown.isEmpty():
        return grid
    gates = None
    while True:
        by_day = daily_gates(grid, lookback_days)
        # One row per run day.  A day's gate depends on earlier days only, so this ends.
        found = {r["run_day"]: r["gate"] for r in by_day.collect()}
        if found == gates:
            return grid
        gates = found
        passed = unknown.join(by_day, "run_day", "left").where(F.col("gate").isNull() | (F.col("day_max") >= F.col("gate")))
        grid = _running_latest(known.unionByName(passed.select(*known.columns)), stored, runs)


def _running_latest(day_max: DataFrame, stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Each ticker's newest date before and after every run day, from its stored one and what it was fed."""
    tickers = stored.select("ticker").unionByName(day_max.select("ticker")).distinct()
    days = [F.lit(r["run_day"]) for r in runs.where("run_day is not null").collect()]  # bounded by the calendar
    grid = (
        tickers.select("ticker", F.explode(F.array(*days).cast("array<date>")).alias("run_day"))
        .join(day_max, ["ticker", "run_day"], "left")
        .join(stored, "ticker", "left")
    )
    by_day = Window.partitionBy("ticker").orderBy("run_day")
    fed_before = F.max("day_max").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    fed_through = F.max("day_max").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    # The grid feeds the gates, the rollovers and, through the gates, the inserts.
    return grid.select(
        "ticker",
        "run_day",
        F.greatest("latest_date", fed_before).alias("latest_before"),
        F.greatest("latest_date", fed_through).alias("latest_after"),
    ).checkpoint(eager=True)


def daily_gates(grid: DataFrame, lookback_days: int = ingest.LOOKBACK_DAYS) -> DataFrame:
    """(run_day, data_frontier, gate): the frontier each run starts from and its look-back start."""
    return grid.groupBy("run_day").agg(F.min("latest_before").alias("data_frontier")).withColumn(
        "gate", F.date_sub("data_frontier", lookback_days)
    )


def gated_rows(fed: DataFrame, gates: DataFrame) -> DataFrame:
    """Feed rows that pass their run's gate (all rows of a run without a frontier)."""
    return fed.join(gates, "run_day").where(F.col("gate").isNull() | (F.col("bar_date") >= F.col("gate")))


def replayed_inserts(fed: DataFrame, gates: DataFrame, bars: DataFrame, dividends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars, dividends) the runs insert, each with the ``run_day`` that inserted it."""
    rows = gated_rows(fed, gates)
    staged = ingest.feed_bars(ingest.round_feed_prices(rows), keep=("pulled_at", "run_day"))
    first_bars = staged.groupBy("ticker", "snap_date").agg(
        F.min(F.struct("pulled_at", *ingest.BAR_VALUES)).alias("b"), F.min("run_day").alias("run_day")
    ).select("ticker", "snap_date", *[f"b.{c}" for c in ingest.BAR_VALUES], "run_day")
    new_bars = first_bars.join(bars.select("ticker", "snap_date"), ["ticker", "snap_date"], "left_anti")
    divs = ingest.feed_dividends(rows, keep=("pulled_at", "run_day"))
    first_divs = divs.groupBy("ticker", "snap_date").agg(
        F.min(F.struct("pulled_at", "amount")).alias("d"), F.min("run_day").alias("run_day")
    ).select("ticker", "snap_date", "d.amount", "run_day")
    new_divs = first_divs.join(dividends.select("ticker", "snap_date"), ["ticker", "snap_date"], "left_anti")
    return new_bars, new_divs


def basket_frontier_days(member_rows: DataFrame, grid: DataFrame) -> DataFrame:
    """(basket_id, run_day, old_frontier, new_frontier): each basket's frontier before and after every run."""
    return member_rows.join(grid, "ticker").groupBy("basket_id", "run_day").agg(
        F.min("latest_before").alias("old_frontier"), F.min("latest_after").alias("new_frontier")
    )


def basket_rollovers(member_rows: DataFrame, grid: DataFrame) -> DataFrame:
    """(run_day, basket_id, old_frontier, new_frontier, report_month) of every run that moves a basket's month."""
    per_day = basket_frontier_days(member_rows, grid)
    moved = (
        F.col("old_frontier").isNotNull()
        & F.col("new_frontier").isNotNull()
        & (F.trunc("old_frontier", "month") != F.trunc("new_frontier", "month"))
    )
    return per_day.where(moved).select(
        "run_day", "basket_id", "old_frontier", "new_frontier", F.trunc("new_frontier", "month").alias("report_month")
    )


def month_edges(bars: DataFrame, *by: str) -> DataFrame:
    """The first and last bar of each ticker and month, and of each value of ``by`` in it."""
    bar = F.struct("snap_date", "close", "close_adj")
    edges = bars.groupBy("ticker", F.trunc("snap_date", "month").alias("month"), *by).agg(
        F.array(F.min_by(bar, "snap_date"), F.max_by(bar, "snap_date")).alias("edges")
    )
    return edges.select("ticker", *by, F.inline("edges"))


def at_run_day(ticker: str = "ticker", run_day: str = "run_day") -> Column:
    """Names a ticker's history as it stood on a run day; :func:`ticker_of` undoes it."""
    return F.concat(F.date_format(run_day, "yyyy-MM-dd"), F.lit(" "), F.col(ticker))


def ticker_of(name: str) -> Column:
    return F.substr(F.col(name), F.lit(12))


def as_arrived(stored: DataFrame, inserted: DataFrame, reported: DataFrame) -> DataFrame:
    """Stored rows, and those inserted by then, for each (ticker, run_day) of ``reported``.

    ``inserted`` has the columns of ``stored`` and ``arrived``.  ``ticker`` becomes the name
    that :func:`at_run_day` gives.
    """
    rows = stored.withColumn("arrived", F.lit(None).cast("date")).unionByName(inserted)
    seen = rows.join(reported, "ticker").where(F.col("arrived").isNull() | (F.col("arrived") <= F.col("run_day")))
    return seen.withColumn("ticker", at_run_day()).select(*stored.columns)
