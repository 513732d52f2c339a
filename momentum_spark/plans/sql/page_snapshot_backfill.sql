-- Snapshot rows from every parsed page whose url is a tracked ticker's performance page.
WITH cut AS (
       SELECT page_id, url, fetched_at, html, instr(html, 'trailingReturns') AS mk FROM performance_pages),
     obj AS (
       SELECT *, CASE WHEN mk > 0 AND instr(substr(html, mk + 17), '}}') > 0
                      THEN substr(html, mk + 17, instr(substr(html, mk + 17), '}}') + 1) END AS o
       FROM cut),
     parsed AS (
       SELECT page_id, url, fetched_at,
              CASE WHEN o IS NOT NULL AND json_valid(o)
                        AND json_type(o, '$.oneYear.raw') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN CAST(json_extract(o, '$.oneYear.raw') AS DOUBLE) END AS one_year_raw
       FROM obj),
     t AS (SELECT DISTINCT ticker FROM basket_members)
SELECT t.ticker AS etf, CAST(date_trunc('second', p.fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS pull_timestamp,
       p.one_year_raw AS return
FROM parsed p JOIN t ON p.url = 'https://finance.example.com/quote/' || t.ticker || '/performance?p=' || t.ticker
WHERE p.one_year_raw IS NOT NULL
