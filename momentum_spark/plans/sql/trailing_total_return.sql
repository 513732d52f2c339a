-- Trailing one-year total return at end anchor 2025-12-01 (start 2024-12-01):
-- closes of the latest bars strictly before each anchor, dividends in
-- (start_date, end_date] reducing the start price, 0 when there are none.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
w AS (
  SELECT t.ticker,
    (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = t.ticker AND b.snap_date < DATE '2024-12-01') AS start_date,
    (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = t.ticker AND b.snap_date < DATE '2025-12-01') AS end_date
  FROM (SELECT DISTINCT ticker FROM daily_bars) t),
v AS (
  SELECT w.ticker, w.start_date, w.end_date, s.close AS start_close, e.close AS end_close,
    CASE WHEN w.start_date IS NULL THEN NULL ELSE COALESCE((
      SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
      WHERE d.ticker = w.ticker AND d.snap_date > w.start_date AND d.snap_date <= w.end_date), 0) END AS dividends
  FROM w
  LEFT JOIN bars s ON s.ticker = w.ticker AND s.snap_date = w.start_date
  LEFT JOIN bars e ON e.ticker = w.ticker AND e.snap_date = w.end_date)
SELECT ticker, start_date, end_date, start_close, end_close, dividends,
  (end_close / NULLIF(start_close - dividends, 0) - 1) * 100 AS total_return
FROM v
