"""The change alert: compare current page readings with the stored snapshots.

A basket has changed when any of its members has no stored reading, or a
current reading that differs from the latest stored one (exact comparison,
NULL equal to NULL).  Its leader is the member with the highest current
reading, ties by the lower list position.  Both are one aggregate per
basket (``max`` of a flag and ``max_by`` on a composite key), combined
partially on the map side, so a basket's members are never gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from momentum_spark.operators.ranking import usable


def basket_changes(member_rows: DataFrame, current: DataFrame, stored: DataFrame) -> DataFrame:
    """(basket_id, changed, leader, leader_reading) per basket.

    ``member_rows``: basket_id, ticker, ord (distinct members);
    ``current``: ticker, one_year_raw; ``stored``: etf, return (latest).
    """
    s = stored.select(F.col("etf").alias("ticker"), F.col("return").alias("stored"), F.lit(True).alias("has_stored"))
    rows = member_rows.join(current, "ticker", "left").join(s, "ticker", "left")
    reading = F.col("one_year_raw")
    differs = F.col("has_stored").isNull() | ~reading.eqNullSafe(F.col("stored"))
    key = F.when(usable(reading), F.struct(reading.alias("r"), (-F.col("ord")).alias("o")))
    return rows.groupBy("basket_id").agg(
        F.max(differs).alias("changed"),
        F.max_by(F.struct(F.col("ticker").alias("leader"), reading.alias("leader_reading")), key).alias("w"),
    ).select("basket_id", "changed", "w.leader", "w.leader_reading")
