"""Report text: exact cent rounding, no negative zero, escaped HTML."""

from __future__ import annotations

from momentum_spark.functions.rounding import return_text


def test_return_text_rounds_the_binary_value(spark):
    values = [2.675, 0.125, 0.215, 12.345, 1.005, -1.5, 12.0, 1234567.891]
    df = spark.createDataFrame([(v,) for v in [*values, -0.001, None]], "x double")
    got = [r[0] for r in df.select(return_text("x")).collect()]
    # Python formats the exact binary value with correct rounding.
    assert got == [f"{v:.2f}" for v in values] + ["0.00", None]
