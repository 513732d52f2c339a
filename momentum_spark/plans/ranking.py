"""Named queries that rank baskets and name their leaders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momentum_spark.functions.symbols import display_symbol
from momentum_spark.operators import frontier as fr
from momentum_spark.operators import ranking
from momentum_spark.operators.history import month_bars_with_dividends
from momentum_spark.operators.returns import trailing_returns_from_months
from momentum_spark.plans.returns import PANEL_FIRST_ANCHOR, PANEL_LAST_ANCHOR
from momentum_spark.session import checkpoint_root
from momentum_spark.sources.tables import read_table

RANKED_COLUMNS = [
    "basket_id", "rank", "ticker", "start_date", "end_date", "dividends", "total_return", "is_leader",
]


def ranked_at_frontier(
    bars: DataFrame, dividends: DataFrame, basket_members: DataFrame, horizon: int = 12,
    missing_dividends: str = "zero",
) -> DataFrame:
    """Rank every basket with a frontier at its own end anchor.

    Prices are read once: the monthly summary, about a twentieth of the
    daily rows, is checkpointed in the shared checkpoint folder and gives
    both each ticker's newest date (for the frontiers) and the return
    panel.  The panel covers each ticker's own months, so no separate pass
    is needed to find which months the baskets ask for; the join on
    (ticker, end anchor) picks them.
    """
    member_rows = fr.members(basket_members)
    checkpoint_root(bars.sparkSession)
    months = month_bars_with_dividends(bars, dividends).checkpoint(eager=True)
    latest = months.groupBy("ticker").agg(F.max("last_date").alias("latest_date"))
    anchors = fr.anchors_of(fr.basket_frontiers(member_rows, latest), horizon).where(
        F.col("frontier").isNotNull()
    )
    panel = trailing_returns_from_months(months, None, None, horizon, missing_dividends)
    member_anchors = member_rows.join(anchors.select("basket_id", "end_anchor", "frontier"), "basket_id")
    rows = ranking.member_returns(member_anchors, panel)
    return ranking.rank_members(rows, "total_return")


def month_bounds(anchors: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    """Earliest and latest anchor as two dates, from one single-row aggregate.

    The bounds limit the return panel to the months needed.  Taking them
    as literal values (rather than scalar subqueries) keeps the plan that
    uses them small.  With no anchors, both are the same placeholder month
    and the join with the empty anchor table yields no rows.
    """
    row = anchors.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return dt.date(1970, 1, 1), dt.date(1970, 1, 1)
    return row["lo"], row["hi"]


def ranked_at_anchors(
    bars: DataFrame, dividends: DataFrame, member_rows: DataFrame, basket_months: DataFrame, horizon: int = 12,
) -> DataFrame:
    """Rank members at given (basket_id, report_month) end anchors.

    A basket may appear with several months; each month is ranked on its
    own.  The return panel spans only the requested months and only the
    members' tickers: prices and dividends are semi-joined with the member
    list (small, so broadcast at run time) before the monthly aggregate.
    """
    lo, hi = month_bounds(basket_months, "report_month")
    tickers = member_rows.select("ticker").distinct()
    bars = bars.join(tickers, "ticker", "left_semi")
    dividends = dividends.join(tickers, "ticker", "left_semi")
    panel = trailing_returns_from_months(month_bars_with_dividends(bars, dividends), lo, hi, horizon)
    member_anchors = member_rows.join(basket_months, "basket_id").withColumn("end_anchor", F.col("report_month"))
    rows = ranking.member_returns(member_anchors, panel)
    return ranking.rank_members(rows, "total_return", ("basket_id", "report_month"))


def ranked_returns(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Members of each basket ranked by trailing return at the basket's anchors."""
    bars, divs, members = (read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members"))
    return ranked_at_frontier(bars, divs, members, horizon).select(*RANKED_COLUMNS)


def with_descriptions(rows: DataFrame, fund_names: DataFrame) -> DataFrame:
    """Add symbol and description (NULL when the symbol has no name row)."""
    names = fund_names.select("symbol", "description").where(F.col("symbol").isNotNull())
    return rows.withColumn("symbol", display_symbol("ticker")).join(names, "symbol", "left")


def basket_ranking_at_frontier(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """As of each basket's last completed month: ranking, descriptions, leader."""
    bars, divs, members, names = (
        read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members", "fund_names")
    )
    ranked = ranked_at_frontier(bars, divs, members, horizon)
    return with_descriptions(ranked, names).select(
        "basket_id", "rank", "ticker", "description", "start_date", "end_date", "total_return", "is_leader"
    )


def basket_leader(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Each basket's leader, its display symbol and unrounded return."""
    bars, divs, members = (read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members"))
    lead = ranking.leaders(ranked_at_frontier(bars, divs, members, horizon))
    return lead.select("basket_id", "leader", display_symbol("leader").alias("leader_symbol"), "leader_return")


def leader_history(
    bars: DataFrame, dividends: DataFrame, basket_members: DataFrame,
    first_anchor: dt.date = PANEL_FIRST_ANCHOR, last_anchor: dt.date = PANEL_LAST_ANCHOR, horizon: int = 12,
    months: DataFrame | None = None,
) -> DataFrame:
    """The momentum pick of every basket at every month start in the range.

    ``months`` is the monthly summary of ``bars`` and ``dividends`` when
    the caller already has it.
    """
    months = months if months is not None else month_bars_with_dividends(bars, dividends)
    panel = trailing_returns_from_months(months, first_anchor, last_anchor, horizon).where(ranking.usable(F.col("total_return")))
    rows = ranking.join_returns(fr.members(basket_members), panel.select("ticker", "anchor", "total_return"))
    return ranking.group_leaders(rows, "total_return", ("basket_id", "anchor")).withColumnRenamed("anchor", "month")


def monthly_leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket and month start: the member with the highest trailing return."""
    bars, divs, members = (read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members"))
    return leader_history(bars, divs, members).select("basket_id", "month", "leader", "total_return")


def leader_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a basket's pick moves to another fund."""
    hist = monthly_leader_history(spark, data_dir)
    w = Window.partitionBy("basket_id").orderBy("month")
    return (
        hist.withColumn("previous_leader", F.lag("leader").over(w))
        .where(F.col("previous_leader").isNotNull() & (F.col("previous_leader") != F.col("leader")))
        .select("basket_id", "month", "previous_leader", "leader", "total_return")
    )


def holding_returns(
    bars: DataFrame, dividends: DataFrame, basket_members: DataFrame,
    first_anchor: dt.date = PANEL_FIRST_ANCHOR, last_anchor: dt.date = PANEL_LAST_ANCHOR, horizon: int = 12,
    months: DataFrame | None = None,
) -> DataFrame:
    """What following each basket's monthly pick returns, month by month.

    The fund picked at month start M is held from its last bar before M to
    its last bar before M + 1.  Its return over that month uses the same
    convention as the trailing return (dividends in the window reduce the
    start price).  ``growth`` compounds the monthly returns of a basket up to
    and including M; a month without a holding return leaves it unchanged, and a total loss ends at 0.
    Both the one-month and the twelve-month panels come from one monthly
    summary of the history, checkpointed once, and the compounding is a per-basket window over
    at most one row per month.
    """
    checkpoint_root(bars.sparkSession)
    months = months if months is not None else month_bars_with_dividends(bars, dividends).checkpoint(eager=True)
    picks = leader_history(bars, dividends, basket_members, first_anchor, last_anchor, horizon, months)
    month_after = F.add_months(F.lit(last_anchor), 1)
    one_month = trailing_returns_from_months(months, first_anchor, month_after, horizon=1).select(
        F.col("ticker").alias("leader"),
        F.add_months("anchor", -1).alias("month"),
        F.col("start_date").alias("held_from"),
        F.col("end_date").alias("held_to"),
        # Without a bar in the month held there is nothing to measure.
        F.when(F.col("end_date") > F.col("start_date"), F.col("total_return")).alias("holding_return"),
    )
    by_month = Window.partitionBy("basket_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list(1 + F.col("holding_return") / F.lit(100.0)).over(by_month)
    return (
        picks.select("basket_id", "month", "leader", F.col("total_return").alias("trailing_return"))
        .join(one_month, ["leader", "month"], "left")
        .withColumn("growth", F.aggregate(factors, F.lit(1.0), lambda a, x: a * x))
        .select("basket_id", "month", "leader", "trailing_return", "held_from", "held_to", "holding_return", "growth")
    )


def leader_holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket and month start since the data begins: the pick, its return over the month held, and compounded growth."""
    bars, divs, members = (read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members"))
    checkpoint_root(spark)
    months = month_bars_with_dividends(bars, divs).checkpoint(eager=True)
    first, last = month_bounds(months, "month")
    # The newest pick is that at the end of the stored history.
    after = (last + dt.timedelta(days=31)).replace(day=1)
    return holding_returns(bars, divs, members, first, after, months=months)
