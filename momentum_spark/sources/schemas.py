"""Declared schemas of every table the library reads or writes.

Readers always pass these schemas, so a file with a drifted layout fails
loudly instead of being inferred into different types.
"""

from pyspark.sql import types as T

PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("snap_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("close_adj", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

DIVIDENDS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("snap_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

QUOTE_FEED = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

# Closes as stored, adjusted for later splits, and for later splits and dividends.
RESCALED = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("snap_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("split_close", T.DoubleType()),
        T.StructField("total_close", T.DoubleType()),
    ]
)

BASKET_MEMBERS = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
    ]
)

FUND_NAMES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("etf", T.StringType()),
        T.StructField("pull_timestamp", T.TimestampNTZType()),
        T.StructField("return", T.DoubleType()),
    ]
)

PUBLISHED_RETURNS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("monthly_return", T.DoubleType()),
    ]
)

PERFORMANCE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Report rows, one set per basket and reported month.
REPORTS = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("report_month", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("total_return", T.DoubleType()),
        T.StructField("is_leader", T.BooleanType()),
    ]
)

# The stored reports.  A set of rows counts once all its ``members`` are there; of
# several sets for one basket and month, that with the highest revision counts.
REPORT_LOG = T.StructType(
    [*REPORTS.fields, T.StructField("revision", T.LongType()), T.StructField("members", T.LongType())]
)

# The message that announces a basket's report.
MESSAGES = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("report_month", T.DateType()),
        T.StructField("leader_symbol", T.StringType()),
        T.StructField("leader_return_text", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The message that tells of a failed run.
FAILURES = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# A run's staged feed bars: accepted, in the look-back, prices rounded to
# cents, in the stored layout, with the download they came from.
STAGING = T.StructType(
    [
        *PRICES.fields,
        T.StructField("dividends", T.DoubleType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("pull_id", T.LongType()),
    ]
)

# Feed rows a run could not store, tagged with the run.
QUARANTINE = T.StructType([T.StructField("run_id", T.StringType(), False), *QUOTE_FEED.fields])

# Per run: the attempt whose logs hold, and the stored data frontier that the look-back
# starts from.  This one row is written after the logs, so a log that was cut off is never read.
RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("attempt", T.StringType()),
        T.StructField("data_frontier", T.DateType()),
    ]
)

# Each basket's frontier before the merge.  A retried run reads it, and so
# decides its reports exactly as the first attempt did.
FRONTIER_LOG = T.StructType(
    [
        T.StructField("attempt", T.StringType(), False),
        T.StructField("basket_id", T.LongType()),
        T.StructField("old_frontier", T.DateType()),
    ]
)

# Each stored ticker's newest date before the merge.  With it, the
# newest dates after the merge need only the rows inside the look-back.
TICKER_LOG = T.StructType(
    [
        T.StructField("attempt", T.StringType(), False),
        T.StructField("ticker", T.StringType()),
        T.StructField("latest_date", T.DateType()),
    ]
)

# Stored tables of a data folder and their schemas.
TABLES = {
    "daily_bars": PRICES,
    "dividend_events": DIVIDENDS,
    "quote_feed": QUOTE_FEED,
    "basket_members": BASKET_MEMBERS,
    "fund_names": FUND_NAMES,
    "return_snapshots": SNAPSHOTS,
    "published_returns": PUBLISHED_RETURNS,
    "performance_pages": PERFORMANCE_PAGES,
    "seed_lines": SEED_LINES,
}

# Tables the jobs write, beside the stored ones.
JOB_TABLES = {
    "reports": REPORT_LOG,
    "messages": MESSAGES,
    "failures": FAILURES,
    "run_log": RUN_LOG,
    "quarantine": QUARANTINE,
    "frontier_log": FRONTIER_LOG,
    "ticker_log": TICKER_LOG,
    "staging": STAGING,
}
