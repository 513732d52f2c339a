-- First bar on or after the first day of the next month, for months 2019-01..2025-12.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
months AS (SELECT CAST(a AS DATE) AS month FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2025-12-02', INTERVAL 1 MONTH) r(a)),
probes AS (SELECT t.ticker, m.month, CAST(m.month + INTERVAL 1 MONTH AS DATE) AS next_start
           FROM (SELECT DISTINCT ticker FROM daily_bars) t CROSS JOIN months m)
SELECT p.ticker, p.month, b.snap_date AS bar_date, b.close
FROM probes p ASOF LEFT JOIN bars b ON p.ticker = b.ticker AND b.snap_date >= p.next_start
