-- Display symbol of every distinct ticker of baskets and stored prices.
SELECT ticker, CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END AS symbol
FROM (SELECT ticker FROM basket_members UNION SELECT ticker FROM daily_bars)
