"""The declarative replay equals running the refresh job once per download day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from momentum_spark.plans.replay import daily_run_replay, frontier_history
from momentum_spark.sources.tables import read_table
from tests.conftest import data_dir


def test_frontier_history_holds_every_rollover(spark):
    d = data_dir("sf0.001")
    history = frontier_history(spark, d)
    rollovers = daily_run_replay(spark, d).select("run_day", "basket_id", "report_month").distinct()
    months = history.select("run_day", "basket_id", F.trunc("frontier", "month").alias("report_month"))
    assert rollovers.exceptAll(months).count() == 0
    assert history.where(F.col("stale_days") < 0).count() == 0
