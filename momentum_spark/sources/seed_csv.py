"""Backfill CSV files, stored one row per line, parsed into typed rows.

The seed table holds ``(file_name, line_no, line)``.  Price files are
``<ticker>.csv`` (Date, Open, High, Low, Close, Adj Close, Volume);
dividend files are ``<ticker>.DIV.csv`` (Date and the amount as the second
field, whatever the header calls it).

Cleaning rules: a byte-order mark at the start of a file, a trailing
carriage return and empty lines are ignored; the first remaining line of a
file is its header.  The literal ``null`` reads as NULL and decimal text as
the nearest double, never rounded.

All files are parsed at once as one DataFrame.  The header of each file is
found by a ``min(line_no)`` aggregate per file (map-side combined), joined
back on ``file_name``; no file is ever gathered into one task, so a very
long file parses in parallel like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_SUFFIX = ".csv"
DIVIDEND_SUFFIX = ".DIV.csv"
BYTE_ORDER_MARK = "\ufeff"
NULL_TEXT = "null"


def ticker_of(file_name: Column) -> Column:
    """The ticker a seed file belongs to; NULL for names that are not seed files.

    ``ABCD.TO.DIV.csv`` and ``ABCD.TO.csv`` give ``ABCD.TO``; case and
    inner dots are kept.
    """
    n = F.char_length(file_name)
    return (
        F.when(file_name.endswith(DIVIDEND_SUFFIX), F.left(file_name, n - len(DIVIDEND_SUFFIX)))
        .when(file_name.endswith(PRICE_SUFFIX), F.left(file_name, n - len(PRICE_SUFFIX)))
    )


def is_dividend_file(file_name: Column) -> Column:
    return file_name.endswith(DIVIDEND_SUFFIX)


def file_tickers(seed_lines: DataFrame) -> DataFrame:
    """(file_name, ticker, is_dividend) per distinct file name."""
    names = seed_lines.select("file_name").distinct()
    return names.select(
        "file_name", ticker_of(F.col("file_name")).alias("ticker"), is_dividend_file(F.col("file_name")).alias("is_dividend")
    )


def clean_lines(seed_lines: DataFrame) -> DataFrame:
    """Lines without a leading byte-order mark or trailing carriage return; empty lines dropped."""
    line = F.col("line")
    no_bom = F.when((F.col("line_no") == 1) & line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)).otherwise(line)
    text = F.when(no_bom.endswith("\r"), F.left(no_bom, F.char_length(no_bom) - 1)).otherwise(no_bom)
    return seed_lines.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")


def data_lines(seed_lines: DataFrame) -> DataFrame:
    """Cleaned lines after each file's header: (file_name, line_no, text)."""
    lines = clean_lines(seed_lines)
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    return lines.join(headers, "file_name").where(F.col("line_no") > F.col("header_no")).select(
        "file_name", "line_no", "text"
    )


def _field(fields: Column, i: int) -> Column:
    """The i-th field (from 1) as text, NULL when missing or the literal ``null``."""
    v = F.get(fields, i - 1)
    return F.when(v != NULL_TEXT, v)


def _number(fields: Column, i: int, type_name: str) -> Column:
    return _field(fields, i).try_cast(type_name)


def _date(fields: Column) -> Column:
    return F.try_to_date(_field(fields, 1), "yyyy-MM-dd")


def price_rows(seed_lines: DataFrame) -> DataFrame:
    """Typed bars of every price file, one per data line, unrounded."""
    lines = data_lines(seed_lines.where(F.col("file_name").endswith(PRICE_SUFFIX) & ~is_dividend_file(F.col("file_name"))))
    f = F.split(F.col("text"), ",")
    return lines.select(
        ticker_of(F.col("file_name")).alias("ticker"),
        _date(f).alias("snap_date"),
        _number(f, 2, "double").alias("open"),
        _number(f, 3, "double").alias("high"),
        _number(f, 4, "double").alias("low"),
        _number(f, 5, "double").alias("close"),
        _number(f, 6, "double").alias("close_adj"),
        _number(f, 7, "bigint").alias("volume"),
    )


def dividend_rows(seed_lines: DataFrame) -> DataFrame:
    """Typed dividends of every dividend file, one per data line, unrounded."""
    lines = data_lines(seed_lines.where(is_dividend_file(F.col("file_name"))))
    f = F.split(F.col("text"), ",")
    return lines.select(
        ticker_of(F.col("file_name")).alias("ticker"),
        _date(f).alias("snap_date"),
        _number(f, 2, "double").alias("amount"),
    )


def routed_files(seed_lines: DataFrame) -> DataFrame:
    """Per ticker: its price and dividend file names and their data-line counts."""
    counts = data_lines(seed_lines).groupBy("file_name").agg(F.count("*").alias("rows"))
    files = file_tickers(seed_lines).where(F.col("ticker").isNotNull()).join(counts, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return files.groupBy("ticker").agg(
        F.max(F.when(~F.col("is_dividend"), F.col("file_name"))).alias("price_file"),
        F.max(F.when(F.col("is_dividend"), F.col("file_name"))).alias("dividend_file"),
        F.sum(F.when(~F.col("is_dividend"), rows).otherwise(0)).cast("bigint").alias("price_rows"),
        F.sum(F.when(F.col("is_dividend"), rows).otherwise(0)).cast("bigint").alias("dividend_rows"),
    )
