-- Current reading of every tracked ticker (its latest page) stamped 2026-07-10 17:00:00.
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
     latest AS (
       SELECT url, one_year_raw FROM (
         SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM parsed)
       WHERE rn = 1),
     t AS (SELECT DISTINCT ticker FROM basket_members)
SELECT t.ticker AS etf, TIMESTAMP '2026-07-10 17:00:00' AS pull_timestamp, l.one_year_raw AS return
FROM t LEFT JOIN latest l ON l.url = 'https://finance.example.com/quote/' || t.ticker || '/performance?p=' || t.ticker
