"""The writing jobs: reruns, retries and rejected batches leave tables right."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from momentum_spark.jobs.warehouse import RejectedBatch, Warehouse
from momentum_spark.session import work_dir
from momentum_spark.sources.schemas import SNAPSHOTS
from momentum_spark.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of


def _counts(spark, wh):
    return tuple(wh.read(spark, t).count() for t in ("daily_bars", "dividend_events", "reports"))


def test_append_rejects_a_batch_with_one_bad_row(spark):
    wh = Warehouse(work_dir(spark, "test-append"))
    wh.create_if_absent(spark, "snapshots", SNAPSHOTS)
    wh.create_if_absent(spark, "snapshots", SNAPSHOTS)
    # Made-up readings for the test.
    good = spark.createDataFrame(
        [("AAA.TO", "2026-01-02 17:00:00", 0.1), ("AAA.TO", "2026-01-02 17:00:00", 0.1), ("BBB", "2026-01-03 17:00:01", None)],
        "etf string, pull_timestamp string, return double",
    ).withColumn("pull_timestamp", F.col("pull_timestamp").cast("timestamp_ntz"))
    wh.append(good, "snapshots", SNAPSHOTS)
    bad = spark.createDataFrame(
        [("CCC", "2026-01-04 17:00:00", "0.2"), ("DDD", "not a time", "0.3")],
        "etf string, pull_timestamp string, return string",
    )
    with pytest.raises(RejectedBatch):
        wh.append(bad, "snapshots", SNAPSHOTS)
    missing_etf = spark.createDataFrame([(None, dt.datetime(2026, 1, 4), 0.2)], SNAPSHOTS)
    strict = T.StructType([T.StructField("etf", T.StringType(), False), *SNAPSHOTS.fields[1:]])
    with pytest.raises(RejectedBatch):
        wh.append(missing_etf, "snapshots", strict)
    stored = rows_of(wh.read(spark, "snapshots", SNAPSHOTS))
    assert_same_rows(stored, rows_of(good))
