-- Feed bars with a missing price or volume, per download day and ticker, with counts per missing value.
SELECT CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_day, ticker, count(*) AS rows,
       count(*) FILTER (WHERE open IS NULL) AS missing_open,
       count(*) FILTER (WHERE high IS NULL) AS missing_high,
       count(*) FILTER (WHERE low IS NULL) AS missing_low,
       count(*) FILTER (WHERE close IS NULL) AS missing_close,
       count(*) FILTER (WHERE adj_close IS NULL) AS missing_adj_close,
       count(*) FILTER (WHERE volume IS NULL) AS missing_volume
FROM quote_feed
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL OR volume IS NULL
GROUP BY 1, 2
