-- Stored bars that some download delivered with a different rounded close.
WITH feed AS (
       SELECT DISTINCT pull_id, ticker, bar_date, CAST(printf('%.2f', close) AS DOUBLE) + 0.0 AS feed_close
       FROM quote_feed
       WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
         AND adj_close IS NOT NULL AND volume IS NOT NULL),
     stored AS (
       SELECT DISTINCT ticker, snap_date, close AS stored_close FROM daily_bars WHERE close IS NOT NULL)
SELECT s.ticker, s.snap_date AS bar_date, s.stored_close,
       count(DISTINCT f.pull_id) AS downloads, max(abs(f.feed_close - s.stored_close)) AS max_abs_diff
FROM stored s JOIN feed f ON f.ticker = s.ticker AND f.bar_date = s.snap_date
WHERE f.feed_close <> s.stored_close
GROUP BY s.ticker, s.snap_date, s.stored_close
