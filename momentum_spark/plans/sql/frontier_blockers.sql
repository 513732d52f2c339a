-- Members whose latest date is the basket frontier while another member is newer.
WITH l AS (SELECT ticker, max(snap_date) AS latest_date FROM daily_bars GROUP BY ticker),
m AS (SELECT DISTINCT basket_id, ticker FROM basket_members),
ml AS (SELECT m.basket_id, m.ticker, l.latest_date FROM m LEFT JOIN l USING (ticker)),
f AS (SELECT basket_id, min(latest_date) AS frontier, max(latest_date) AS newest FROM ml GROUP BY basket_id)
SELECT ml.basket_id, ml.ticker, ml.latest_date, f.newest, CAST(f.newest - ml.latest_date AS INTEGER) AS lag_days
FROM ml JOIN f USING (basket_id)
WHERE ml.latest_date = f.frontier AND f.frontier < f.newest
