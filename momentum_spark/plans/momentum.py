"""Named queries on whether the momentum rule pays off."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.operators import frontier as fr
from momentum_spark.operators import momentum
from momentum_spark.operators.history import month_bars_with_dividends
from momentum_spark.operators.ranking import group_pairs, join_returns, usable
from momentum_spark.operators.returns import trailing_returns_from_months
from momentum_spark.operators.substitutes import closest_funds
from momentum_spark.plans.ranking import month_bounds
from momentum_spark.session import checkpoint_root
from momentum_spark.sources.tables import read_tables

LOOKBACKS = tuple(range(1, 13))
PICKERS = 40_000  # random pickers whose results are compared with the rule's
SAME = 1e-9  # relative difference up to which two results are equal


def basket_picks(bars: DataFrame, dividends: DataFrame, basket_members: DataFrame, lookbacks: tuple[int, ...] = (12,)) -> DataFrame:
    """Each basket's picks and members' returns in every month of the history.

    Prices are read once, for the checkpointed monthly summary.
    """
    checkpoint_root(bars.sparkSession)
    months = month_bars_with_dividends(bars, dividends).checkpoint(eager=True)
    first, last = month_bounds(months, "month")
    panel = momentum.momentum_panel(months, first, last, lookbacks)
    return momentum.monthly_picks(fr.members(basket_members), panel, months.select("month").distinct(), len(lookbacks))


def _picks(spark: SparkSession, data_dir: str, lookbacks: tuple[int, ...] = (12,)) -> DataFrame:
    return basket_picks(*read_tables(spark, data_dir, "daily_bars", "dividend_events", "basket_members"), lookbacks)


def momentum_vs_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket: what following the monthly pick returned, and what holding all members did."""
    return momentum.rule_and_holding(_picks(spark, data_dir))


def lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket and look-back of 1 to 12 months: the compounded return of its monthly picks."""
    return momentum.compare_lookbacks(_picks(spark, data_dir, LOOKBACKS), LOOKBACKS)


@F.arrow_udf(T.DoubleType())
def _random_share(baskets: pa.Array, paths: pa.Array) -> pa.Array:
    """Share of random pickers that do at least as well as the rule, for each basket's list of months."""
    out = []
    for basket, path in zip(baskets.to_pylist(), paths.to_pylist()):
        rng = np.random.default_rng(abs(basket))
        rule, lucky = 1.0, np.ones(PICKERS)
        for month in path:
            rule *= 1 + month["rule"] / 100
            choices = 1 + np.array(month["choices"]) / 100
            lucky *= choices[rng.integers(len(choices), size=PICKERS)]
        out.append(float(np.mean((lucky >= rule) | np.isclose(lucky, rule, rtol=SAME, atol=0))))
    return pa.array(out, pa.float64())


def luck(picks: DataFrame) -> DataFrame:
    """Per basket: the rule's return, and the share of random monthly picks that do as well.

    The share comes from simulated pickers, seeded by basket, so it is within about 0.01 of the true one.
    """
    known = picks.select("basket_id", "month", F.col("picks")[0]["held"].alias("rule"), "choices").where("rule is not null")
    paths = known.groupBy("basket_id").agg(momentum.in_month_order("rule", "choices").alias("path"))
    return paths.select(
        "basket_id",
        F.size("path").cast("bigint").alias("months"),
        momentum.growth(F.transform("path", lambda x: x["rule"])).alias("rule_return"),
        _random_share("basket_id", "path").alias("random_share"),
    )


def pick_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket: how likely picking a random member every month would have done as well as the rule."""
    return luck(_picks(spark, data_dir))


def compare_with_published(
    bars: DataFrame, dividends: DataFrame, basket_members: DataFrame, readings: DataFrame, horizon: int = 12
) -> DataFrame:
    """Per basket and month: the picks by computed and by published returns, and what a difference costs.

    A fund's published return of a month is its last reading in it.  Only members with both
    returns, and with a bar in the month before, are compared; a basket needs two of them.
    """
    latest = F.max_by("return", F.struct("pull_timestamp", "return"))
    published = readings.where(F.col("return").isNotNull()).groupBy(
        F.col("etf").alias("ticker"), F.trunc("pull_timestamp", "month").alias("month")
    ).agg((latest * 100).alias("published"))
    first, last = month_bounds(published, "month")
    computed = trailing_returns_from_months(month_bars_with_dividends(bars, dividends), first, last, horizon)
    fresh = F.col("end_date") >= F.add_months("anchor", -1)
    computed = computed.where(fresh & usable(F.col("total_return"))).select("ticker", F.col("anchor").alias("month"), F.col("total_return").alias("computed"))
    both = computed.join(published.where(usable(F.col("published"))), ["ticker", "month"])
    rows = join_returns(fr.members(basket_members), both)
    return group_pairs(rows, ("basket_id", "month"), "computed", "published").where("members >= 2").select(
        "basket_id",
        "month",
        "members",
        F.col("by_computed.ticker").alias("computed_leader"),
        F.col("by_published.ticker").alias("published_leader"),
        (F.col("by_computed.ticker") == F.col("by_published.ticker")).alias("agree"),
        (F.col("by_computed.computed") - F.col("by_published.computed")).alias("return_given_up"),
        "max_gap",
    )


def published_pick_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket and month: do picks by computed and by published returns agree?"""
    return compare_with_published(*read_tables(spark, data_dir, "daily_bars", "dividend_events", "basket_members", "return_snapshots"))


def substitute_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked fund: the three funds still trading whose monthly returns were most like its own."""
    bars, dividends, basket_members = read_tables(spark, data_dir, "daily_bars", "dividend_events", "basket_members")
    checkpoint_root(spark)
    return closest_funds(month_bars_with_dividends(bars, dividends).checkpoint(eager=True), basket_members)
