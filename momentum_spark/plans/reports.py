"""Named queries that build report content from the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from momentum_spark.operators import ranking, reports
from momentum_spark.plans.ranking import ranked_at_frontier
from momentum_spark.sources.tables import read_table


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, divs, members = (read_table(spark, data_dir, t) for t in ("daily_bars", "dividend_events", "basket_members"))
    return ranked_at_frontier(bars, divs, members)


def summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transposed summary table per basket: symbols, returns, descriptions."""
    lists = reports.summary_lists(_ranked(spark, data_dir), read_table(spark, data_dir, "fund_names"))
    return reports.summary_wide(lists)


def render_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per basket: subject naming the leader and an HTML body."""
    ranked = _ranked(spark, data_dir)
    lists = reports.summary_lists(ranked, read_table(spark, data_dir, "fund_names"))
    return reports.render(ranking.leaders(ranked), lists)
