-- Latest bar strictly before each first-of-month anchor 2019-02-01..2026-01-01.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
anchors AS (SELECT CAST(a AS DATE) AS anchor FROM range(TIMESTAMP '2019-02-01', TIMESTAMP '2026-01-02', INTERVAL 1 MONTH) r(a)),
probes AS (SELECT t.ticker, a.anchor FROM (SELECT DISTINCT ticker FROM daily_bars) t CROSS JOIN anchors a)
SELECT p.ticker, p.anchor, b.snap_date AS bar_date, b.close
FROM probes p ASOF LEFT JOIN bars b ON p.ticker = b.ticker AND b.snap_date < p.anchor
