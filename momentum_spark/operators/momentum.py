"""The momentum rule's payoff: what its picks return while they are held.

The fund picked at month start M is held from its last bar before M to its last bar before
M + 1.  It has a return over that month only if it has a bar in it.

One panel of (ticker, month start) rows answers every question here.  It holds the return of the month
held and the trailing returns that the picks rest on, for any number of look-backs, all
from the same sorted monthly summary.  Baskets reduce it in one aggregate per basket and month.
What is left are lists no longer than the calendar, one per basket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import date_lit
from momentum_spark.operators.ranking import join_returns, usable
from momentum_spark.operators.returns import anchored_bars, total_return


def market_months(months: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last calendar month of the history, or None if it is empty."""
    row = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    return (row["first"], row["last"]) if row["first"] else None


def held_returns(months: DataFrame) -> DataFrame:
    """(ticker, month, held): each ticker's return over every month in which it is known.

    A ticker's months follow each other, so its last bar before a month is that of the row before.
    """
    before = Window.partitionBy("ticker").orderBy("month")
    start = F.lag(F.struct("last_close", "div_le_last")).over(before)
    rows = months.select("ticker", "month", "last_close", "div_le_last", start.alias("s"))
    paid = (F.col("div_le_last") - F.col("s.div_le_last")).cast("double")
    held = total_return(F.col("last_close"), F.col("s.last_close"), paid)
    return rows.select("ticker", "month", held.alias("held")).where(usable(F.col("held")))


def momentum_panel(months: DataFrame, first: dt.date, last: dt.date, lookbacks: tuple[int, ...] = (12,)) -> DataFrame:
    """(ticker, month, held, trailing): for each month start, the return of the month and those before it.

    ``trailing`` lists the return over each look-back, in months, up to the month start.
    """
    panel = anchored_bars(months, first, last, max(lookbacks))
    by_month = Window.partitionBy("ticker").orderBy("anchor_idx")

    def back(n: int) -> Column:
        start = F.first(F.struct("close", "div_le")).over(by_month.rangeBetween(-n, -n))
        return total_return(F.col("close"), start["close"], (F.col("div_le") - start["div_le"]).cast("double"))

    rows = panel.select("ticker", F.col("anchor").alias("month"), F.array(*[back(n) for n in lookbacks]).alias("trailing"))
    rows = rows.where(F.col("month").between(date_lit(first), date_lit(last)))
    return rows.join(held_returns(months), ["ticker", "month"], "left").where(
        F.col("held").isNotNull() | F.exists("trailing", usable)
    )


def monthly_picks(member_rows: DataFrame, panel: DataFrame, market: DataFrame, lookbacks: int = 1) -> DataFrame:
    """Per basket and month with any member's return: the pick of each look-back and all known returns.

    ``picks`` lists structs (value, neg_ord, ticker, held), null where no member has a trailing return.
    ``choices`` holds the known returns of the month, one per member.  ``market`` has the
    calendar months in which anything was traded; others are left out.
    """
    rows = join_returns(member_rows, panel.join(market, "month", "left_semi"))
    best = []
    for n in range(lookbacks):
        value = F.col("trailing")[n]
        pick = F.struct(value.alias("value"), (-F.col("ord")).alias("neg_ord"), "ticker", "held")
        best.append(F.max(F.when(usable(value), pick)))
    return rows.groupBy("basket_id", "month").agg(F.array(*best).alias("picks"), F.sort_array(F.collect_list("held")).alias("choices"))


def growth(rates: Column) -> Column:
    """Percentage that a list of monthly percentages compounds to."""
    return (F.aggregate(rates, F.lit(1.0), lambda v, r: v * (1 + r / 100)) - 1) * 100


def drawdown(rates: Column) -> Column:
    """Largest fall of the compounded value below its highest so far, in percent of that; the start counts."""
    start = F.struct(F.lit(1.0).alias("value"), F.lit(1.0).alias("top"), F.lit(0.0).alias("fall"))

    def month(s: Column, rate: Column) -> Column:
        value = s["value"] * (1 + rate / 100)
        top = F.greatest(s["top"], value)
        return F.struct(value.alias("value"), top.alias("top"), F.greatest(s["fall"], (top - value) / top * 100).alias("fall"))

    return F.aggregate(rates, start, month, lambda s: s["fall"])


def in_month_order(*columns: Column | str) -> Column:
    """A group's rows as a list of structs, oldest month first."""
    return F.array_sort(F.collect_list(F.struct("month", *columns)))


def rule_and_holding(picks: DataFrame) -> DataFrame:
    """Per basket: the rule's compounded return and largest fall beside those of holding all members."""
    rows = picks.withColumn("pick", F.col("picks")[0]).where("pick is not null")
    rows = rows.withColumn("mean", F.aggregate("choices", F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size("choices"), F.lit(0)))
    known = F.when(F.col("pick.held").isNotNull(), F.struct("month", F.col("pick.held").alias("rule"), "mean"))
    path = rows.groupBy("basket_id").agg(
        F.count("pick.held").alias("months"),
        F.count_if(F.col("pick.held").isNull()).alias("unpriced_months"),
        F.array_sort(F.collect_list(known)).alias("path"),
    )
    rule, mean = F.transform("path", lambda x: x["rule"]), F.transform("path", lambda x: x["mean"])
    some = F.col("months") > 0
    return path.select(
        "basket_id",
        "months",
        "unpriced_months",
        F.when(some, growth(rule)).alias("rule_return"),
        F.when(some, growth(mean)).alias("holding_return"),
        F.when(some, drawdown(rule)).alias("rule_drawdown"),
        F.when(some, drawdown(mean)).alias("holding_drawdown"),
    )


def compare_lookbacks(picks: DataFrame, lookbacks: tuple[int, ...]) -> DataFrame:
    """Per basket and look-back: the compounded return of its picks and how often they changed.

    Only months in which every look-back has a pick with a known return count.
    """
    whole = picks.where(F.forall("picks", lambda p: p["held"].isNotNull()))
    each = whole.select("basket_id", "month", F.posexplode("picks").alias("n", "pick"))
    paths = each.groupBy("basket_id", "n").agg(in_month_order("pick.ticker", "pick.held").alias("path"))
    changed = F.zip_with(
        F.slice("path", F.lit(2), F.size("path")), F.slice("path", F.lit(1), F.size("path") - 1), lambda a, b: a["ticker"] != b["ticker"]
    )
    return paths.select(
        "basket_id",
        F.get(F.array(*[F.lit(n) for n in lookbacks]), F.col("n")).alias("lookback"),
        F.size("path").cast("bigint").alias("months"),
        growth(F.transform("path", lambda x: x["held"])).alias("rule_return"),
        F.size(F.filter(changed, lambda x: x)).cast("bigint").alias("switches"),
    )
