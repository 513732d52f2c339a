"""Retries, late rows, other time zones and odd pages, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from momentum_spark.functions.dates import utc_clock
from momentum_spark.functions.pages import one_year_raw
from momentum_spark.jobs.warehouse import Warehouse, insert_absent
from momentum_spark.operators.snapshots import change_points
from momentum_spark.plans.ranking import holding_returns
from momentum_spark.plans.seed import load_seed_files
from momentum_spark.sources.schemas import SNAPSHOTS, TABLES
from momentum_spark.streaming.alerts import current_changes, process_batch


def test_a_failed_attempt_leaves_nothing_that_a_retry_reads(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="retry-test-"))
    rows = spark.createDataFrame([("A.TO", dt.datetime(2025, 1, 2), 0.5)], SNAPSHOTS)
    broken = rows.withColumn("return", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception, match="made-up failure"):
        wh.replace(broken, "staging", "run", SNAPSHOTS)
    assert wh.replace(rows, "staging", "run", SNAPSHOTS).count() == 1


def test_null_keys_are_inserted_once(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="null-key-test-"))
    rows = spark.createDataFrame([("A.TO", dt.datetime(2025, 1, 2), None)], SNAPSHOTS)
    for _ in range(2):
        insert_absent(wh, rows, "readings", SNAPSHOTS.names, SNAPSHOTS)
    assert wh.read(spark, "readings", SNAPSHOTS).count() == 1


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2], [0, 2, 2, 1, 3, 1]])
def test_change_log_does_not_depend_on_batch_order_or_replays(spark, order):
    day = lambda n: dt.datetime(2025, 1, n, 17)
    batches = [[("A.TO", day(1), 0.1)], [("A.TO", day(2), None)], [("A.TO", day(3), 0.1)], [("A.TO", day(4), 0.1), ("B.TO", day(1), None)]]
    wh = Warehouse(tempfile.mkdtemp(prefix="order-test-"))
    for n in order:
        process_batch(wh, spark.createDataFrame(batches[n], SNAPSHOTS))
    expected = change_points(spark.createDataFrame(sum(batches, []), SNAPSHOTS))
    assert sorted(map(str, current_changes(spark, wh).collect())) == sorted(map(str, expected.select(*current_changes(spark, wh).columns).collect()))


def test_last_change_point_stands_for_older_readings(spark):
    day = lambda n: dt.datetime(2025, 1, n, 17)
    # Made-up readings; two share a time, the unchanged ones after them are no change points.
    batches = [
        [("A.TO", day(1), 0.1), ("A.TO", day(1), None), ("B.TO", day(1), 0.3), ("B.TO", day(1), 0.2)],
        [("A.TO", day(2), None), ("B.TO", day(2), 0.2)],
        [("A.TO", day(3), None), ("B.TO", day(4), 0.2), ("C.TO", day(3), 0.5)],
        [("A.TO", day(5), 0.1), ("B.TO", day(5), 0.3)],
    ]
    wh = Warehouse(tempfile.mkdtemp(prefix="older-test-"))
    for batch in batches:
        process_batch(wh, spark.createDataFrame(batch, SNAPSHOTS))
    got = {(r["etf"], r["pull_timestamp"].day, r["return"], r["previous_return"], r["is_first"]) for r in current_changes(spark, wh).collect()}
    assert got == {
        ("A.TO", 1, 0.1, None, True), ("A.TO", 1, None, 0.1, False), ("A.TO", 5, 0.1, None, False),
        ("B.TO", 1, 0.3, None, True), ("B.TO", 1, 0.2, 0.3, False), ("B.TO", 5, 0.3, 0.2, False),
        ("C.TO", 3, 0.5, None, True),
    }


def test_only_numbers_in_valid_json_are_readings(spark):
    page = lambda inside: 'x "trailingReturns":{"oneYear":{"raw":%s}}' % inside
    pages = [page("0.25"), page('"NaN"'), page("NaN"), page('"Infinity"'), page("null"), page("0.25},{") , 'x "trailingReturns":{"a":1} {"oneYear":{"raw":1}}', None]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in df.select(one_year_raw(F.col("html"))).collect()] == [0.25] + [None] * 7


def test_times_do_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT timestamp_micros(1751328000123456) AS t")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        assert df.select(utc_clock("t")).first()[0] == dt.datetime(2025, 7, 1, 0, 0, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_second_seed_load_adds_nothing(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="seed-test-"))
    lines = spark.createDataFrame(
        [
            ("A.TO.csv", 1, "Date,Open,High,Low,Close,Adj Close,Volume"),
            ("A.TO.csv", 2, "2025-01-02,1,2,1,2,2,100"),
            ("A.TO.DIV.csv", 1, "Date,Dividends"),
            ("A.TO.DIV.csv", 2, "2025-01-02,0.1"),
        ],
        TABLES["seed_lines"],
    )
    for _ in range(2):
        load_seed_files(wh, lines)
        assert (wh.read(spark, "daily_bars").count(), wh.read(spark, "dividend_events").count()) == (1, 1)


def test_a_pick_without_new_bars_has_no_holding_return(spark):
    # One made-up fund that stops trading in February 2021.
    days = [dt.date(2019 + m // 12, m % 12 + 1, 15) for m in range(26)]
    bars = spark.createDataFrame([("A.TO", d, *[10.0 + n] * 5, 1) for n, d in enumerate(days)], TABLES["daily_bars"])
    members = spark.createDataFrame([(1, 0, "A.TO")], TABLES["basket_members"])
    rows = holding_returns(bars, spark.createDataFrame([], TABLES["dividend_events"]), members, dt.date(2021, 1, 1), dt.date(2021, 4, 1)).collect()
    got = {r["month"]: r["holding_return"] for r in rows}
    assert got[dt.date(2021, 2, 1)] == pytest.approx(100 / 34)
    assert got[dt.date(2021, 3, 1)] is None and got[dt.date(2021, 4, 1)] is None
