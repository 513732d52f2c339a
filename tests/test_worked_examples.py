"""Results worked out by hand from a few rows, all made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from momentum_spark.functions import rounding
from momentum_spark.functions.rounding import round_cents_exact
from momentum_spark.operators.history import month_bars_with_dividends
from momentum_spark.operators.momentum import rule_and_holding
from momentum_spark.operators.returns import study_returns, trailing_returns_from_months
from momentum_spark.operators.substitutes import closest_funds
from momentum_spark.plans.momentum import luck
from momentum_spark.sources.schemas import TABLES

CLOSES = """AAA.TO 2022-10-03 47 44, AAA.TO 2022-10-31 50 47.6, AAA.TO 2022-11-01 51 48.5, AAA.TO 2023-10-31 55 55, AAA.TO 2023-11-01 56 56,
BBB.TO 2022-10-28 20 19.6, BBB.TO 2023-10-30 21 21, BBB.TO 2023-11-02 21.5 21.5, CCC.TO 2022-09-30 10 10, CCC.TO 2023-10-31 13 13, CCC.TO 2023-11-01 13.1 13.1"""
PAID = "AAA.TO 2022-10-31 0.5, AAA.TO 2023-04-03 1, AAA.TO 2023-10-31 1, BBB.TO 2023-06-30 0.4"


def bars(spark, text: str):
    rows = [(t, dt.date.fromisoformat(d), float(c), float(c), float(c), float(c), float(a), 1) for t, d, c, a in (r.split() for r in text.split(","))]
    return spark.createDataFrame(rows, TABLES["daily_bars"])


def dividends(spark, text: str):
    rows = [(t, dt.date.fromisoformat(d), float(a)) for t, d, a in (r.split() for r in text.split(",") if r)]
    return spark.createDataFrame(rows, TABLES["dividend_events"])


def test_trailing_and_study_returns(spark):
    months = month_bars_with_dividends(bars(spark, CLOSES), dividends(spark, PAID))
    got = {r["ticker"]: r["total_return"] for r in trailing_returns_from_months(months, dt.date(2023, 11, 1)).collect()}
    assert got == pytest.approx({"AAA.TO": 14.583333, "BBB.TO": 7.142857, "CCC.TO": 30.0}, abs=1e-6)
    study = study_returns(months).where("ticker = 'AAA.TO' and month = date'2023-10-01'").collect()
    assert {(r["window"], r["basis"]): r["total_return"] for r in study} == pytest.approx({
        ("first_last", "close"): 17.021277, ("first_last", "close_adj"): 25.0, ("first_last", "close_dividends"): 23.595506,
        ("last_last", "close"): 10.0, ("last_last", "close_adj"): 15.546218, ("last_last", "close_dividends"): 15.789474,
        ("next_first", "close"): 7.843137, ("next_first", "close_adj"): 13.402062, ("next_first", "close_dividends"): 12.244898,
    }, abs=1e-6)


def test_luck_and_drawdown(spark):
    # The rule gains, then loses a tenth; two of four random paths do the same, one does better.
    picks = [(1, dt.date(2025, m, 1), [(1.0, 0, "A", held)], [-10.0, 10.0]) for m, held in ((1, 10.0), (2, -10.0))]
    picks.append((2, dt.date(2025, 1, 1), [(1.0, 0, "A", -100.0)], [-100.0]))
    picks.append((3, dt.date(2025, 1, 1), [(1.0, 0, "A", None)], []))
    rows = spark.createDataFrame(picks, "basket_id long, month date, picks array<struct<value double, neg_ord int, ticker string, held double>>, choices array<double>")
    shares = {r["basket_id"]: (r["months"], r["rule_return"], r["random_share"]) for r in luck(rows).collect()}
    assert shares[1] == pytest.approx((2, -1.0, 0.75), abs=0.02) and shares[2] == (1, -100.0, 1.0) and 3 not in shares
    got = {r["basket_id"]: tuple(r)[1:] for r in rule_and_holding(rows).collect()}
    assert got[1] == pytest.approx((2, 0, -1.0, 0.0, 10.0, 0.0), abs=1e-9)
    assert got[2] == (1, 0, -100.0, -100.0, 100.0, 100.0) and got[3] == (0, 1, None, None, None, None)


@pytest.mark.parametrize("block", [1, 2048])
def test_substitutes(spark, block):
    # Made up: B and C double A's moves, D moves against it, E never moves, F stopped trading a month early.
    moves = {"A": [1, 2, 1, 2, 1], "B": [1, 3, 1, 3, 1], "C": [1, 3, 1, 3, 1], "D": [2, 1, 2, 1, 2], "E": [1, 1, 1, 1, 1], "F": [1, 2, 1, 2]}
    text = ", ".join(f"{t} 2025-0{m}-15 {c} {c}" for t, closes in moves.items() for m, c in enumerate(closes, 1))
    months = month_bars_with_dividends(bars(spark, text), dividends(spark, "")).checkpoint()
    tickers = spark.createDataFrame([("A",), ("A",), ("E",), ("F",), ("unknown",)], "ticker string")
    got = sorted((r["ticker"], r["rank"], r["substitute"], round(r["correlation"], 6), r["mean_gap"], r["months"]) for r in closest_funds(months, tickers, 3, block=block).collect())
    # A returns 100, -50, 100, -50; B and C 200, -66.7, 200, -66.7; D -50, 100, -50, 100.
    near = pytest.approx((100 + 100 / 6) / 2)
    assert got[:3] == [("A", 1, "B", 1.0, near, 4), ("A", 2, "C", 1.0, near, 4), ("A", 3, "D", -1.0, 150.0, 4)]
    assert [r[:3] for r in got[3:]] == [("F", 1, "A"), ("F", 2, "B"), ("F", 3, "C")]
    assert closest_funds(months, tickers, 5).count() == 0
    assert closest_funds(months.limit(0), tickers).count() == 0


def test_cents_are_those_of_the_exact_value(spark):
    """For ordinary prices, values around half a cent and those too large to be scaled."""
    rng = random.Random(4)
    values = [n / 1000 for n in range(-500, 3000)] + [rng.uniform(-1e3, 1e3) for _ in range(2000)]
    values += [rng.randrange(10**11) / 100 + 0.005 for _ in range(2000)] + [rng.uniform(-1e12, 1e12) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_cents_exact("v").alias("cents")).collect()
    assert [r["cents"] for r in rows] == [float(Decimal(r["v"]).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for r in rows]
    assert not any(str(r["cents"]) == "-0.0" for r in rows)


def test_only_values_near_half_a_cent_are_written_as_text(spark, monkeypatch):
    monkeypatch.setattr(rounding, "_two_decimals", lambda x: F.raise_error(F.lit("written as text")).cast("string"))
    prices = spark.createDataFrame([(12.3456,), (0.1,), (-7.019,), (250000.004,)], "v double")
    assert [r[0] for r in prices.select(round_cents_exact("v")).collect()] == [12.35, 0.1, -7.02, 250000.0]
