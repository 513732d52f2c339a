"""Named queries over the instrument dimension and stored-table hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.functions.symbols import display_symbol
from momentum_spark.operators import frontier as fr
from momentum_spark.sources.tables import read_table


def _all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "basket_members").select("ticker")
    stored = read_table(spark, data_dir, "daily_bars").select("ticker")
    return members.union(stored).where(F.col("ticker").isNotNull()).distinct()


def strip_exchange_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display symbol of every ticker in baskets or stored prices."""
    return _all_tickers(spark, data_dir).select("ticker", display_symbol("ticker").alias("symbol"))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display symbols shared by two or more distinct tickers."""
    t = _all_tickers(spark, data_dir).select("ticker", display_symbol("ticker").alias("symbol"))
    return (
        t.groupBy("symbol")
        .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"), F.count("*").alias("n"))
        .where(F.col("n") >= 2)
        .select("symbol", "tickers", F.col("n").cast("bigint").alias("n"))
    )


def attach_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked tickers whose symbol has a description; others drop out."""
    tickers = read_table(spark, data_dir, "basket_members").select("ticker").where(F.col("ticker").isNotNull()).distinct()
    names = read_table(spark, data_dir, "fund_names").select("symbol", "description").where(F.col("symbol").isNotNull())
    return tickers.withColumn("symbol", display_symbol("ticker")).join(names, "symbol").select(
        "ticker", "symbol", "description"
    )


def scan_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered baskets with each member's symbol and description."""
    member_rows = fr.members(read_table(spark, data_dir, "basket_members"))
    names = read_table(spark, data_dir, "fund_names").select("symbol", "description").where(F.col("symbol").isNotNull())
    return (
        member_rows.withColumn("symbol", display_symbol("ticker"))
        .join(names, "symbol", "left")
        .select("basket_id", "ord", "ticker", "symbol", "description")
    )


def duplicate_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price keys held by more than one row, and how many versions."""
    bars = read_table(spark, data_dir, "daily_bars")
    values = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "close_adj", "volume")])
    return (
        bars.groupBy("ticker", "snap_date")
        .agg(F.count("*").alias("copies"), F.count_distinct(values).alias("versions"))
        .where(F.col("copies") >= 2)
        .select("ticker", "snap_date", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"))
    )
