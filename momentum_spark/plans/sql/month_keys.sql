-- Text keys of every stored trading date.
SELECT DISTINCT snap_date, strftime(snap_date, '%Y-%m-%d') AS date_text, strftime(snap_date, '%Y-%m') AS month_key,
       CAST(date_trunc('month', snap_date) AS DATE) AS month_start,
       strftime(snap_date - INTERVAL 12 MONTH, '%Y-%m') AS prior_month_key
FROM daily_bars
