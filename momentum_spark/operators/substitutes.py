"""Funds that moved most like another one.

Each fund is one row: its monthly returns as a list no longer than the calendar.  Funds are dealt
into blocks, and every block of tracked funds meets every block of candidates in a task of its own.  So
neither the number of funds nor the number of pairs has to fit one task, and no row is made for a pair that
is not among a fund's best of a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import date_lit
from momentum_spark.operators.momentum import held_returns, market_months

BLOCK = 2048  # funds of each side that a task compares, about
MIN_MONTHS = 24
BEST = 3

PAIRS = "ticker string, substitute string, correlation double, mean_gap double, months bigint"


def _matrix(paths: pa.ChunkedArray, first: int, width: int) -> np.ndarray:
    """Returns by fund and month from ``first`` on, NaN where unknown."""
    lists = paths.combine_chunks()
    points = lists.flatten()
    out = np.full((len(lists), width), np.nan)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    out[rows, points.field("at").to_numpy() - first] = points.field("held").to_numpy()
    return out


def likeness(own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlation, mean absolute gap and number of common months of one fund with each row of ``others``.

    The correlation is NaN where either side's returns are all equal.  It is rounded to 12 decimals, so that
    equal ones tie whatever order their sums were taken in.
    """
    both = ~np.isnan(own) & ~np.isnan(others)
    months = both.sum(1)
    n = np.maximum(months, 1)

    def spread(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        varies = np.where(both, x, np.inf).min(1) < np.where(both, x, -np.inf).max(1)
        return np.where(both, x - (np.where(both, x, 0).sum(1) / n)[:, None], 0), varies

    (a, a_varies), (b, b_varies) = spread(np.broadcast_to(own, others.shape)), spread(others)
    size = np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
    alike = np.divide((a * b).sum(1), size, out=np.full(len(others), np.nan), where=a_varies & b_varies & (size > 0))
    return np.round(alike, 12), np.where(both, np.abs(own - others), 0).sum(1) / n, months


def closest_funds(months: DataFrame, tickers: DataFrame, min_months: int = MIN_MONTHS, best: int = BEST, block: int = BLOCK) -> DataFrame:
    """(ticker, rank, substitute, correlation, mean_gap, months): for each of ``tickers``, the funds most like it.

    ``months`` is the monthly summary with dividends, checkpointed.  Substitutes have a return in the newest
    month; pairs need ``min_months`` months in which both returns are known.  Infinite returns count as unknown.
    """
    calendar = market_months(months)
    if calendar is None:
        return months.sparkSession.createDataFrame([], "ticker string, rank int, " + PAIRS.removeprefix("ticker string, "))
    first, last = (d.year * 12 + d.month for d in calendar)
    at = (F.year("month") * 12 + F.month("month")).alias("at")
    known = held_returns(months).where(F.abs("held") < float("inf"))
    funds = known.groupBy("ticker").agg(
        F.collect_list(F.struct(at, "held")).alias("path"), F.max("month").alias("newest")
    ).checkpoint(eager=True)
    tracked = funds.join(tickers.select("ticker").distinct(), "ticker", "left_semi").select("ticker", "path")
    trading = funds.where(F.col("newest") == date_lit(calendar[1])).select(F.col("ticker").alias("substitute"), F.col("path").alias("moves"))
    parts = -(-funds.count() // block) or 1

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each fund in its own block, once for every block of the other side."""
        blocks = F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))
        return side.select("*", F.pmod(F.xxhash64(side.columns[0]), F.lit(parts)).alias(own), F.explode(blocks).alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("substitute")  # ties go to the smaller one
        names, others = np.array(right["substitute"].to_pylist(), object), _matrix(right["moves"], first, last - first + 1)
        out = []
        for ticker, own in zip(left["ticker"].to_pylist(), _matrix(left["path"], first, last - first + 1)):
            alike, gap, common = likeness(own, others)
            alike[(common < min_months) | (names == ticker)] = np.nan
            top = np.argsort(-alike, kind="stable")[:best]  # NaN sorts last
            out += [(ticker, names[k], alike[k], gap[k], common[k]) for k in top if not np.isnan(alike[k])]
        types = (pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64())
        columns = list(zip(*out)) or [()] * len(types)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["ticker", "substitute", "correlation", "mean_gap", "months"])

    pairs = dealt(tracked, "a", "b").groupBy("a", "b").cogroup(dealt(trading, "b", "a").groupBy("a", "b")).applyInArrow(compare, PAIRS)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "substitute")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("ticker", "rank", "substitute", "correlation", "mean_gap", "months")
