"""Ticker-month summaries of price history, the shared base of every return.

Daily bars are reduced once to one row per ticker and month that holds bars
(first and last bar with their closes).  The reduction runs as a hash
aggregate with map-side combining, so roughly twenty daily rows collapse
into one before the shuffle.

Dividend windows are answered without a range join.  Each month row gets
running dividend sums at three probe points, computed by one sort of the
ticker's month rows merged with its dividend rows:

* ``div_le_last``  - sum of dividends dated on or before the month's last bar,
* ``div_lt_last``  - sum of dividends dated strictly before the last bar,
* ``div_lt_first`` - sum of dividends dated strictly before the first bar,

with matching counts.  Any window sum between two bars is then a
difference of two running sums, and the window's row count tells an empty
window from one whose dividends sum to zero.  Sums are exact decimals, so
they do not depend on partitioning or order.

Everything after the month aggregate is partitioned by ``ticker`` only:
the later grouping on (ticker, month) and windows over ticker reuse that
partitioning and add no shuffle.  A ticker's rows are bounded by its months
of history, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import month_index, month_start

# Exact decimal type of dividend sums: amounts carry at most 6 decimals.
DIVIDEND_DECIMAL = "decimal(38,6)"


def distinct_dividends(dividends: DataFrame) -> DataFrame:
    """One row per (ticker, snap_date) with a non-NULL amount.

    Rows sharing a key are copies, so any of them represents the key.
    """
    return (
        dividends.select("ticker", "snap_date", "amount")
        .where(F.col("amount").isNotNull() & F.col("ticker").isNotNull() & F.col("snap_date").isNotNull())
        .groupBy("ticker", "snap_date")
        .agg(F.max("amount").alias("amount"))
    )


def month_bars(bars: DataFrame, with_counts: bool = False) -> DataFrame:
    """First and last bar of each ticker's months that hold bars.

    Columns: ticker, month, month_idx, first_date, first_close,
    first_close_adj, last_date, last_close, last_close_adj, and with
    ``with_counts`` the number of distinct bar dates.  A NULL close stays
    NULL; exact repeated bars do not change a minimum or maximum.
    """
    counts = [F.count_distinct("snap_date").alias("bars")] if with_counts else []
    b = bars.select("ticker", "snap_date", "close", "close_adj").where(
        F.col("ticker").isNotNull() & F.col("snap_date").isNotNull()
    )
    return (
        b.withColumn("month", month_start("snap_date"))
        .groupBy("ticker", "month")
        .agg(
            F.min("snap_date").alias("first_date"),
            F.min_by("close", "snap_date").alias("first_close"),
            F.min_by("close_adj", "snap_date").alias("first_close_adj"),
            F.max("snap_date").alias("last_date"),
            F.max_by("close", "snap_date").alias("last_close"),
            F.max_by("close_adj", "snap_date").alias("last_close_adj"),
            *counts,
        )
        .withColumn("month_idx", month_index("month"))
    )


def month_bars_with_dividends(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """:func:`month_bars` plus running dividend sums and counts per ticker.

    Adds div_le_last, n_le_last, div_lt_last, n_lt_last, div_lt_first,
    n_lt_first (sums as exact decimals, counts as bigint).
    """
    months = month_bars(bars)
    divs = distinct_dividends(dividends)

    # Probe rows: (kind 0) strictly before a date sorts ahead of a dividend
    # on that date (kind 1); (kind 2) on-or-before sorts after it.  Each
    # probe carries its month row, so no join is needed afterwards.
    month_cols = [c for c in months.columns if c not in ("ticker", "month")]
    probes = months.select(
        "ticker",
        "month",
        F.struct(*month_cols).alias("m"),
        F.explode(
            F.array(
                F.struct(F.lit("le_last").alias("probe"), F.col("last_date").alias("at"), F.lit(2).alias("kind")),
                F.struct(F.lit("lt_last").alias("probe"), F.col("last_date").alias("at"), F.lit(0).alias("kind")),
                F.struct(F.lit("lt_first").alias("probe"), F.col("first_date").alias("at"), F.lit(0).alias("kind")),
            )
        ).alias("p"),
    ).select(
        "ticker", "month", "m", "p.probe", "p.at", "p.kind", F.lit(None).cast(DIVIDEND_DECIMAL).alias("amount")
    )
    events = divs.select(
        "ticker",
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast(months.select(F.struct(*month_cols).alias("m")).schema["m"].dataType).alias("m"),
        F.lit(None).cast("string").alias("probe"),
        F.col("snap_date").alias("at"),
        F.lit(1).alias("kind"),
        F.col("amount").cast(DIVIDEND_DECIMAL).alias("amount"),
    )
    running = Window.partitionBy("ticker").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(DIVIDEND_DECIMAL)
    return (
        probes.unionByName(events)
        .withColumn("cum", F.coalesce(F.sum("amount").over(running), zero))
        .withColumn("cnt", F.count("amount").over(running))
        .where(F.col("probe").isNotNull())
        .groupBy("ticker", "month")
        .agg(
            F.first("m", ignorenulls=True).alias("m"),
            *[
                agg
                for name in ("le_last", "lt_last", "lt_first")
                for agg in (
                    F.max(F.when(F.col("probe") == name, F.col("cum"))).alias(f"div_{name}"),
                    F.max(F.when(F.col("probe") == name, F.col("cnt"))).alias(f"n_{name}"),
                )
            ],
        )
        .select("ticker", "month", "m.*", *[c for name in ("le_last", "lt_last", "lt_first") for c in (f"div_{name}", f"n_{name}")])
    )
