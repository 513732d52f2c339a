"""Snapshot history of published returns: latest readings and change points.

Readings of a fund are ordered by pull_timestamp, ties by return
descending with NULL last, and exact repeated rows count once.  Every
aggregate here is per fund; a fund contributes one reading per poll, so
its rows are bounded by the number of polls, and ``max`` of a struct
combines partially on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.dates import wall_clock


def distinct_readings(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("etf", "pull_timestamp", "return").where(
        F.col("etf").isNotNull() & F.col("pull_timestamp").isNotNull()
    ).distinct()


def latest_readings(snapshots: DataFrame) -> DataFrame:
    """Each fund's last reading: greatest timestamp, then highest return.

    Spark orders a NULL struct field first, so ``max`` prefers a non-NULL
    return among readings that share the greatest timestamp.
    """
    r = snapshots.select("etf", "pull_timestamp", "return").where(
        F.col("etf").isNotNull() & F.col("pull_timestamp").isNotNull()
    )
    return r.groupBy("etf").agg(F.max(F.struct("pull_timestamp", "return")).alias("r")).select(
        "etf", "r.pull_timestamp", "r.return"
    )


def change_points(snapshots: DataFrame) -> DataFrame:
    """Readings that are a fund's first or differ from its previous reading."""
    order = Window.partitionBy("etf").orderBy(F.col("pull_timestamp").asc(), F.col("return").desc_nulls_last())
    r = distinct_readings(snapshots)
    return (
        r.withColumn("previous_return", F.lag("return").over(order))
        .withColumn("is_first", F.row_number().over(order) == 1)
        .where(F.col("is_first") | ~F.col("return").eqNullSafe(F.col("previous_return")))
        .select("etf", "pull_timestamp", "return", "previous_return", "is_first")
    )


def compare_readings(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Current readings against the latest stored ones, per fund.

    ``current`` has (etf, current_return); ``stored`` has (etf, return).
    A fund without history differs; a stored fund without a current
    reading gives no row.  The comparison is exact, NULL equal to NULL.
    """
    s = stored.select("etf", F.col("return").alias("previous_return"), F.lit(True).alias("has_history"))
    return current.join(s, "etf", "left").select(
        "etf",
        "current_return",
        "previous_return",
        F.coalesce("has_history", F.lit(False)).alias("has_history"),
        (
            F.col("has_history").isNull() | ~F.col("current_return").eqNullSafe(F.col("previous_return"))
        ).alias("differs"),
    )


def readings_on_day(snapshots: DataFrame, day: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """(current, stored): latest readings dated ``day`` and dated before it."""
    d = F.lit(dt.date.fromisoformat(day) if isinstance(day, str) else day)
    on_day = snapshots.where(F.to_date("pull_timestamp") == d)
    before = snapshots.where(F.to_date("pull_timestamp") < d)
    return latest_readings(on_day), latest_readings(before)


def stamp(readings: DataFrame, run_ts: dt.datetime | str | Column) -> DataFrame:
    """Snapshot rows (etf, pull_timestamp, return) at ``run_ts`` in whole seconds."""
    ts = F.date_trunc("second", wall_clock(run_ts)).cast("timestamp_ntz")
    return readings.select(F.col("ticker").alias("etf"), ts.alias("pull_timestamp"), F.col("one_year_raw").alias("return"))
