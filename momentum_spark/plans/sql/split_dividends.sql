-- Positive feed dividends, rounded to cents on the exact binary value after the test.
SELECT ticker, bar_date AS snap_date, CAST(printf('%.2f', dividends) AS DOUBLE) + 0.0 AS amount
FROM quote_feed
WHERE dividends > 0
