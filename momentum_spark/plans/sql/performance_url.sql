-- Each tracked ticker's performance page address and how many stored pages carry it exactly.
WITH t AS (SELECT DISTINCT ticker, 'https://finance.example.com/quote/' || ticker || '/performance?p=' || ticker AS url
           FROM basket_members)
SELECT t.ticker, t.url, count(p.page_id) AS pages
FROM t LEFT JOIN performance_pages p ON p.url = t.url
GROUP BY t.ticker, t.url
