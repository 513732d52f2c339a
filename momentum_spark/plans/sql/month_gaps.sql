-- Months strictly between a ticker's first and last bar month that hold no bar.
WITH r AS (SELECT ticker, CAST(date_trunc('month', min(snap_date)) AS DATE) AS lo,
                  CAST(date_trunc('month', max(snap_date)) AS DATE) AS hi FROM daily_bars GROUP BY ticker),
s AS (SELECT r.ticker, CAST(g AS DATE) AS month FROM r, range(r.lo, r.hi, INTERVAL 1 MONTH) t(g))
SELECT s.ticker, s.month FROM s
WHERE s.month > (SELECT lo FROM r WHERE r.ticker = s.ticker)
  AND NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = s.ticker
                  AND CAST(date_trunc('month', b.snap_date) AS DATE) = s.month)
