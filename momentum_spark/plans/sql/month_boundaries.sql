-- First and last bar of each ticker-month with closes and distinct dates.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close, close_adj FROM daily_bars),
m AS (SELECT ticker, CAST(date_trunc('month', snap_date) AS DATE) AS month, min(snap_date) AS first_date,
             max(snap_date) AS last_date, count(DISTINCT snap_date) AS bars FROM bars GROUP BY ALL)
SELECT m.ticker, m.month, m.first_date, f.close AS first_close, f.close_adj AS first_close_adj,
       m.last_date, l.close AS last_close, l.close_adj AS last_close_adj, m.bars
FROM m JOIN bars f ON f.ticker = m.ticker AND f.snap_date = m.first_date
       JOIN bars l ON l.ticker = m.ticker AND l.snap_date = m.last_date
