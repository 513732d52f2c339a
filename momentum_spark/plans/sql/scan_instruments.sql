-- Baskets with each distinct member's lowest list position, display symbol and description.
WITH m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker)
SELECT m.basket_id, m.ord, m.ticker, (CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END) AS symbol, n.description
FROM m LEFT JOIN fund_names n ON n.symbol = (CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END)
