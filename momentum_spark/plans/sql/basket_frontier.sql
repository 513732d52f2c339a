-- Per basket: oldest newest date among members with bars.
WITH l AS (SELECT ticker, max(snap_date) AS latest_date FROM daily_bars GROUP BY ticker),
m AS (SELECT DISTINCT basket_id, ticker FROM basket_members)
SELECT m.basket_id, min(l.latest_date) AS frontier, count(*) AS members, count(l.latest_date) AS members_with_bars
FROM m LEFT JOIN l USING (ticker) GROUP BY m.basket_id
