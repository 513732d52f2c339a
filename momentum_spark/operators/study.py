"""Comparing computed study returns with issuer-published figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from momentum_spark.functions.rounding import round_half_even
from momentum_spark.operators.returns import STUDY_BASES, STUDY_WINDOWS


def published_months(published: DataFrame) -> DataFrame:
    """(ticker, month, published_return) from ``yyyy-MM`` month text.

    Rows whose month text is not a valid ``yyyy-MM`` are dropped; repeated
    rows count once.  Returns stay in percent, NULL kept.
    """
    text = F.col("month")
    month = F.when(text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))
    return (
        published.select("ticker", month.alias("month"), F.col("monthly_return").alias("published_return"))
        .where(F.col("ticker").isNotNull() & F.col("month").isNotNull())
        .groupBy("ticker", "month")
        .agg(F.max("published_return").alias("published_return"))
    )


def return_errors(grid: DataFrame, published: DataFrame) -> DataFrame:
    """Signed error of every computed study return against the published one."""
    return (
        grid.join(published, ["ticker", "month"])
        .where(F.col("total_return").isNotNull() & F.col("published_return").isNotNull())
        .select(
            "ticker",
            "month",
            "window",
            "basis",
            F.col("total_return").alias("computed_return"),
            "published_return",
            round_half_even(F.col("total_return") - F.col("published_return"), 1).alias("error"),
        )
    )


def _order(c: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(c))


def method_ranking(errors: DataFrame) -> DataFrame:
    """Rank the (window, basis) definitions by mean absolute error over all rows."""
    diff = F.col("computed_return") - F.col("published_return")
    per_method = errors.groupBy("window", "basis").agg(
        F.count("*").alias("months"),
        F.avg(F.abs(diff)).alias("mean_abs_error"),
        F.avg(diff).alias("mean_error"),
    )
    # At most nine rows: a window over the whole aggregate is cheap.
    order = Window.orderBy("mean_abs_error", _order("window", STUDY_WINDOWS), _order("basis", STUDY_BASES))
    return per_method.select(
        "window", "basis", F.col("months").cast("bigint"), "mean_abs_error", "mean_error",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def best_method_per_ticker(errors: DataFrame) -> DataFrame:
    """Per ticker: the definition with the smallest mean absolute error."""
    diff = F.abs(F.col("computed_return") - F.col("published_return"))
    per = errors.groupBy("ticker", "window", "basis").agg(
        F.avg(diff).alias("mean_abs_error"), F.count("*").alias("months")
    )
    key = F.struct(
        F.col("mean_abs_error"), _order("window", STUDY_WINDOWS).alias("w"), _order("basis", STUDY_BASES).alias("b")
    )
    best = per.groupBy("ticker").agg(F.min_by(F.struct("window", "basis", "mean_abs_error", "months"), key).alias("x"))
    return best.select(
        "ticker", "x.window", "x.basis", "x.mean_abs_error", F.col("x.months").cast("bigint").alias("months")
    )
