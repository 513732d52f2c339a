"""Calendar lookups over ticker-month rows: forward as-of bars and gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import date_lit


def _months(start: Column, end: Column) -> Column:
    """Firsts of month from ``start`` to ``end``; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>")
    )


def forward_bars(months: DataFrame, lo: dt.date | str | Column, hi: dt.date | str | Column) -> DataFrame:
    """First bar in any month after M, for every ticker and month M in [lo, hi].

    A month row m answers every M from the previous month holding bars up
    to m minus one month; months after the ticker's last month get NULLs.
    Columns: ticker, month, bar_date, close.
    """
    by_month = Window.partitionBy("ticker").orderBy("month")
    low, high = date_lit(lo), date_lit(hi)
    m = months.select(
        "ticker",
        "month",
        "first_date",
        "first_close",
        F.lag("month").over(by_month).alias("prev_month"),
        F.lead("month").over(by_month).alias("next_month"),
    )
    covered = _months(
        F.greatest(F.coalesce(F.col("prev_month"), low), low), F.least(F.add_months(F.col("month"), -1), high)
    )
    tail = F.when(
        F.col("next_month").isNull(), _months(F.greatest(F.col("month"), low), high)
    ).otherwise(F.array().cast("array<date>"))
    hits = m.select(
        "ticker", F.explode(covered).alias("probe"), F.col("first_date").alias("bar_date"),
        F.col("first_close").alias("close"),
    )
    misses = m.select(
        "ticker", F.explode(tail).alias("probe"), F.lit(None).cast("date").alias("bar_date"),
        F.lit(None).cast("double").alias("close"),
    )
    return hits.unionByName(misses).withColumnRenamed("probe", "month")


def month_gaps(months: DataFrame) -> DataFrame:
    """Months without a bar strictly between a ticker's first and last month."""
    by_month = Window.partitionBy("ticker").orderBy("month")
    m = months.select("ticker", "month", F.lead("month").over(by_month).alias("next_month"))
    gap = _months(F.add_months(F.col("month"), 1), F.add_months(F.col("next_month"), -1))
    return m.where(F.col("next_month").isNotNull()).select("ticker", F.explode(gap).alias("month"))
