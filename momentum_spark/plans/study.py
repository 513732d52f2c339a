"""Named queries of the return-definition study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from momentum_spark.operators import study
from momentum_spark.plans.returns import return_method_grid
from momentum_spark.sources.tables import read_table


def scan_study_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer-published one-year returns with the month text as a date."""
    return study.published_months(read_table(spark, data_dir, "published_returns"))


def return_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, rounded difference of each study return from the published one."""
    return study.return_errors(return_method_grid(spark, data_dir), scan_study_csv(spark, data_dir))


def best_return_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine definitions ranked by mean absolute error over all funds."""
    return study.method_ranking(return_error(spark, data_dir))
