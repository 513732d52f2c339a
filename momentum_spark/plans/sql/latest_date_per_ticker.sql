-- Newest stored date and number of distinct dates per ticker.
SELECT ticker, max(snap_date) AS latest_date, count(DISTINCT snap_date) AS bars
FROM daily_bars GROUP BY ticker
