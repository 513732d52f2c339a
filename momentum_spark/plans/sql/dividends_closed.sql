-- Dividends in [start_date, end_date] of each last-to-last window, 0 when none.
WITH bars AS (SELECT DISTINCT ticker, snap_date FROM daily_bars),
divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
m AS (SELECT ticker, CAST(date_trunc('month', snap_date) AS DATE) AS month, max(snap_date) AS last_date FROM bars GROUP BY ALL),
w AS (SELECT e.ticker, e.month, p.last_date AS start_date, e.last_date AS end_date
      FROM m e JOIN m p ON p.ticker = e.ticker AND p.month = CAST(e.month - INTERVAL 12 MONTH AS DATE))
SELECT w.ticker, w.month, w.start_date, w.end_date,
  COALESCE((SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
            WHERE d.ticker = w.ticker AND d.snap_date BETWEEN w.start_date AND w.end_date), 0) AS dividends
FROM w
