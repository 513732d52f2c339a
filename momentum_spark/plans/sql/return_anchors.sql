-- Per basket with a frontier: first of the frontier's month and a year before it.
WITH l AS (SELECT ticker, max(snap_date) AS latest_date FROM daily_bars GROUP BY ticker),
m AS (SELECT DISTINCT basket_id, ticker FROM basket_members),
f AS (SELECT m.basket_id, min(l.latest_date) AS frontier FROM m LEFT JOIN l USING (ticker) GROUP BY m.basket_id)
SELECT basket_id, frontier, CAST(date_trunc('month', frontier) AS DATE) AS end_anchor,
       CAST(date_trunc('month', frontier) - INTERVAL 12 MONTH AS DATE) AS start_anchor
FROM f WHERE frontier IS NOT NULL
