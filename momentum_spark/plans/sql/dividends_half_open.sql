-- Dividends in (start_date, end_date] of the trailing window at every
-- anchor 2020-01-01..2026-01-01; NULL when no dividend row falls inside.
WITH bars AS (SELECT DISTINCT ticker, snap_date FROM daily_bars),
divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
anchors AS (SELECT CAST(a AS DATE) AS anchor FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-02', INTERVAL 1 MONTH) r(a)),
w AS (
  SELECT t.ticker, a.anchor,
    (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = t.ticker AND b.snap_date < CAST(a.anchor - INTERVAL 12 MONTH AS DATE)) AS start_date,
    (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = t.ticker AND b.snap_date < a.anchor) AS end_date
  FROM (SELECT DISTINCT ticker FROM daily_bars) t CROSS JOIN anchors a)
SELECT w.ticker, w.anchor, w.start_date, w.end_date,
  (SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
   WHERE d.ticker = w.ticker AND d.snap_date > w.start_date AND d.snap_date <= w.end_date) AS dividends
FROM w WHERE w.start_date IS NOT NULL AND w.end_date IS NOT NULL
