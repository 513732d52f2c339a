-- Display symbols shared by two or more distinct tickers of baskets and stored prices.
WITH t AS (SELECT ticker, CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END AS symbol
           FROM (SELECT ticker FROM basket_members UNION SELECT ticker FROM daily_bars))
SELECT symbol, list_sort(list(ticker)) AS tickers, count(*) AS n
FROM t GROUP BY symbol HAVING count(*) > 1
