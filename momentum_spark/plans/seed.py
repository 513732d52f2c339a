"""Named queries over the backfill CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.jobs.warehouse import Warehouse, insert_absent
from momentum_spark.operators import ingest
from momentum_spark.sources import seed_csv
from momentum_spark.sources.tables import read_table


def ticker_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker and kind of every seed file."""
    return seed_csv.file_tickers(read_table(spark, data_dir, "seed_lines"))


def scan_seed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price file parsed into typed bars."""
    return seed_csv.price_rows(read_table(spark, data_dir, "seed_lines"))


def scan_seed_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dividend file parsed into typed dividends."""
    return seed_csv.dividend_rows(read_table(spark, data_dir, "seed_lines"))


def route_seed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: its price file, optional dividend file and their row counts."""
    return seed_csv.routed_files(read_table(spark, data_dir, "seed_lines"))


def seed_inserts(seed_rows: DataFrame, stored: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """Seed rows whose key is not stored; of a repeated new key, the smallest values."""
    keyed = seed_rows.where(F.col("ticker").isNotNull() & F.col("snap_date").isNotNull())
    best = keyed.groupBy("ticker", "snap_date").agg(F.min(F.struct(*values)).alias("b"))
    return ingest.new_keys_only(best, stored, None).select("ticker", "snap_date", *[f"b.{c}" for c in values])


def distinct_keys(stored: DataFrame) -> DataFrame:
    """Stored rows once per (ticker, snap_date); rows sharing a key are copies."""
    return stored.dropDuplicates(["ticker", "snap_date"])


def seeded_prices(seed_lines: DataFrame, bars: DataFrame) -> DataFrame:
    """The bars the backfill inserts."""
    return seed_inserts(seed_csv.price_rows(seed_lines), bars, ingest.BAR_VALUES)


def seeded_dividends(seed_lines: DataFrame, dividends: DataFrame) -> DataFrame:
    """The dividends the backfill inserts."""
    return seed_inserts(seed_csv.dividend_rows(seed_lines), dividends, ("amount",))


def load_seed_files(wh: Warehouse, seed_lines: DataFrame) -> None:
    """Append the seed files' new bars and dividends to the stored tables; a second load adds nothing."""
    spark, keys = seed_lines.sparkSession, ["ticker", "snap_date"]
    insert_absent(wh, seeded_prices(seed_lines, wh.read(spark, "daily_bars")), "daily_bars", keys)
    insert_absent(wh, seeded_dividends(seed_lines, wh.read(spark, "dividend_events")), "dividend_events", keys)


def seed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price table after loading the seed files through the insert-only merge."""
    wh = Warehouse.over_data_dir(spark, data_dir, "seed", ("daily_bars", "dividend_events"))
    load_seed_files(wh, read_table(spark, data_dir, "seed_lines"))
    return distinct_keys(wh.read(spark, "daily_bars"))
