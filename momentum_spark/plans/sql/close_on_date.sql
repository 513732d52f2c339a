-- Stored close of every (ticker, date) the feed delivered; NULL when not stored.
SELECT k.ticker, k.bar_date, b.close AS stored_close
FROM (SELECT DISTINCT ticker, bar_date FROM quote_feed) k
LEFT JOIN (SELECT DISTINCT ticker, snap_date, close FROM daily_bars) b
  ON b.ticker = k.ticker AND b.snap_date = k.bar_date
