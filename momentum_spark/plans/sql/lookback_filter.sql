-- Feed rows dated on or after the stored data frontier minus seven days.
WITH latest AS (SELECT ticker, max(snap_date) AS d FROM daily_bars GROUP BY ticker),
     f AS (SELECT min(d) AS f0 FROM latest)
SELECT q.* FROM quote_feed q, f
WHERE f.f0 IS NULL OR q.bar_date >= f.f0 - 7
