-- Stored price keys held by two or more rows, with the number of distinct versions among them.
WITH c AS (SELECT ticker, snap_date, count(*) AS copies FROM daily_bars GROUP BY ticker, snap_date HAVING count(*) > 1),
     v AS (SELECT ticker, snap_date, count(*) AS versions FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY ticker, snap_date)
SELECT c.ticker, c.snap_date, c.copies, v.versions FROM c JOIN v USING (ticker, snap_date)
