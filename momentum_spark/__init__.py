"""Momentum ranking of funds on Spark.

The package loads daily prices and dividends, computes trailing one-year
total returns, ranks baskets of funds and names each basket's monthly
leader.  Every operator is a function from DataFrames to DataFrames built
from Spark SQL expressions, so the same plan serves four funds or millions.

Subpackages:

* ``sources``   - declared schemas and readers for stored tables, the quote
  feed, seed CSV lines, published returns and performance pages.
* ``functions`` - column expressions: symbols, urls, rounding, dates, page
  parsing and HTML escaping.
* ``operators`` - the relational work: frontiers, as-of lookups, dividend
  windows, return kernels, ranking, snapshots, merges and reports.
* ``plans``     - named queries taking ``(spark, data_dir)``.
* ``jobs``      - runs that write tables: refresh, backfill, alerts.
* ``streaming`` - Structured Streaming forms of the refresh and the alert.
"""

from momentum_spark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
