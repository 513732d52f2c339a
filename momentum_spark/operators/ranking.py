"""Ranking baskets by trailing return and naming leaders.

Rank order inside a basket: total_return descending on unrounded values,
ties by the lower list position (``ord``); NULL and NaN returns come after
all others, by ``ord``.  The leader is rank 1 when its return is a real
number.  Baskets hold a handful of members, so the per-basket window is
small whatever the table size; the joins that attach returns to members
are left to adaptive execution, which splits the partitions of a fund held
by very many baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Members of one fund that one task joins to its returns.
MEMBERS_PER_TASK = 100_000


def usable(c: Column) -> Column:
    """True for a non-NULL, non-NaN value."""
    return c.isNotNull() & ~F.isnan(c)


def join_returns(member_rows: DataFrame, returns: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows per ticker, such as monthly returns, to the members that hold it.

    A fund that very many baskets hold would send all its members to one task.  Its
    members are dealt over several, and its few return rows repeated for each.  The list
    of such funds has at most one row per ``MEMBERS_PER_TASK`` members, so it is broadcast.
    """
    parts = F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int")
    hot = F.broadcast(member_rows.groupBy("ticker").agg(parts.alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = member_rows.join(hot, "ticker", "left").withColumn("part", F.pmod(F.xxhash64("basket_id"), parts).cast("int")).drop("parts")
    repeated = returns.join(hot, "ticker", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(repeated, ["ticker", "part"], how).drop("part")


def rank_members(rows: DataFrame, value: str, group: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Add ``rank`` and ``is_leader`` ranking ``value`` within ``group``."""
    ok = usable(F.col(value))
    order = Window.partitionBy(*group).orderBy(
        F.when(ok, 0).otherwise(1), F.when(ok, F.col(value)).desc(), F.col("ord").asc(), F.col("ticker").asc()
    )
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "is_leader", (F.col("rank") == 1) & ok
    )


def member_returns(member_anchors: DataFrame, returns: DataFrame) -> DataFrame:
    """Attach per-(ticker, anchor) returns to members at their basket's anchor.

    ``member_anchors`` has basket_id, ticker, ord, end_anchor; members
    without a return row keep NULL columns.
    """
    r = returns.withColumnRenamed("anchor", "end_anchor")
    return member_anchors.join(r, ["ticker", "end_anchor"], "left")


def leaders(ranked: DataFrame, group: tuple[str, ...] = ("basket_id",), value: str = "total_return") -> DataFrame:
    """One row per group: the rank-1 member when it leads, else NULLs."""
    return (
        ranked.where(F.col("rank") == 1)
        .select(
            *group,
            F.when(F.col("is_leader"), F.col("ticker")).alias("leader"),
            F.when(F.col("is_leader"), F.col(value)).alias("leader_return"),
        )
    )


def group_leaders(rows: DataFrame, value: str, group: tuple[str, ...]) -> DataFrame:
    """Highest usable ``value`` per group, ties by lower ord, as one aggregate.

    Groups without a usable value give no row.  ``max_by`` on a composite
    key aggregates with map-side combining, so no group is ever collected
    into a single task.
    """
    ok = rows.where(usable(F.col(value)))
    key = F.struct(F.col(value), (-F.col("ord")).alias("neg_ord"), F.col("ticker"))
    return ok.groupBy(*group).agg(
        F.max_by(F.struct(F.col("ticker").alias("leader"), F.col(value).alias(value)), key).alias("w")
    ).select(*group, "w.leader", f"w.{value}")


def group_pairs(rows: DataFrame, group: tuple[str, ...], a: str, b: str) -> DataFrame:
    """Per group: its best member by each of two usable values, and how far these differ at most.

    Adds ``by_<a>`` and ``by_<b>``, structs with the member's ticker and both values; ties go to the lower ord.
    """
    def best(value: str):
        order = F.struct(F.col(value), -F.col("ord"), F.col("ticker"))
        return F.max_by(F.struct("ticker", a, b), order).alias(f"by_{value}")

    return rows.groupBy(*group).agg(
        F.count("*").alias("members"), best(a), best(b), F.max(F.abs(F.col(a) - F.col(b))).alias("max_gap")
    )
