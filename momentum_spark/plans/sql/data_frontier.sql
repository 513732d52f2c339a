-- Oldest of all tickers' newest dates, with counts.
WITH l AS (SELECT ticker, max(snap_date) AS latest_date FROM daily_bars GROUP BY ticker)
SELECT (SELECT min(latest_date) FROM l) AS frontier,
       (SELECT count(*) FROM l) AS tickers,
       (SELECT count(*) FROM l WHERE latest_date = (SELECT min(latest_date) FROM l)) AS at_frontier
