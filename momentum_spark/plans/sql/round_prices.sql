-- Feed rows with the five prices rounded to cents on the exact binary value.
SELECT pull_id, ticker, bar_date,
       CAST(printf('%.2f', open) AS DOUBLE) + 0.0 AS open,
       CAST(printf('%.2f', high) AS DOUBLE) + 0.0 AS high,
       CAST(printf('%.2f', low) AS DOUBLE) + 0.0 AS low,
       CAST(printf('%.2f', close) AS DOUBLE) + 0.0 AS close,
       CAST(printf('%.2f', adj_close) AS DOUBLE) + 0.0 AS adj_close,
       volume, dividends, pulled_at
FROM quote_feed
