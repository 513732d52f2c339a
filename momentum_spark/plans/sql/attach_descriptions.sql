-- Tracked tickers with the description of their display symbol; tickers without one drop out.
WITH t AS (SELECT DISTINCT ticker FROM basket_members)
SELECT t.ticker, n.symbol, n.description
FROM t JOIN fund_names n ON n.symbol = (CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END)
