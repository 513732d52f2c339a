-- Ranges of trading days that each tracked fund lacks, of those that the next report needs.
WITH usable AS (SELECT DISTINCT ticker, snap_date FROM daily_bars WHERE close IS NOT NULL AND NOT isnan(close)),
     market AS (SELECT DISTINCT snap_date FROM usable),
     span AS (SELECT CAST(date_trunc('month', max(snap_date)) - INTERVAL 11 MONTH AS DATE) AS s FROM market),
     needed AS (
       SELECT snap_date, row_number() OVER (ORDER BY snap_date) AS n FROM market
       WHERE snap_date >= COALESCE((SELECT max(snap_date) FROM market, span WHERE snap_date < s), (SELECT min(snap_date) FROM market))),
     lacking AS (
       SELECT t.ticker, n.snap_date, n.n - row_number() OVER (PARTITION BY t.ticker ORDER BY n.n) AS island
       FROM (SELECT DISTINCT ticker FROM basket_members) t, needed n
       WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.ticker = t.ticker AND u.snap_date = n.snap_date)),
     ranges AS (SELECT ticker, min(snap_date) AS from_date, max(snap_date) AS to_date, count(*) AS days FROM lacking GROUP BY ticker, island),
     own AS (SELECT ticker, min(snap_date) AS a, max(snap_date) AS b FROM usable GROUP BY ticker)
SELECT r.*, CASE WHEN a IS NULL THEN 'new' WHEN to_date < a THEN 'history' WHEN from_date > b THEN 'recent' ELSE 'gap' END AS reason
FROM ranges r LEFT JOIN own USING (ticker)
