-- Members with no bar before their basket's start anchor.
WITH l AS (SELECT ticker, max(snap_date) AS latest_date, min(snap_date) AS first_date FROM daily_bars GROUP BY ticker),
m AS (SELECT DISTINCT basket_id, ticker FROM basket_members),
f AS (SELECT m.basket_id, min(l.latest_date) AS frontier FROM m LEFT JOIN l USING (ticker) GROUP BY m.basket_id),
a AS (SELECT basket_id, CAST(date_trunc('month', frontier) - INTERVAL 12 MONTH AS DATE) AS start_anchor FROM f WHERE frontier IS NOT NULL)
SELECT m.basket_id, m.ticker, l.first_date, a.start_anchor
FROM m JOIN a USING (basket_id) LEFT JOIN l USING (ticker)
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = m.ticker AND b.snap_date < a.start_anchor)
