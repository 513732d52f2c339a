-- Members ranked by the one-year return of their latest page; symbol and description attached.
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
     m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker),
     r AS (
       SELECT m.*, l.one_year_raw,
              CASE WHEN length(m.ticker) > 3 AND substr(m.ticker, length(m.ticker) - 2, 1) = '.'
                   THEN substr(m.ticker, 1, length(m.ticker) - 3) ELSE m.ticker END AS symbol
       FROM m LEFT JOIN latest l
         ON l.url = 'https://finance.example.com/quote/' || m.ticker || '/performance?p=' || m.ticker),
     ranked AS (
       SELECT *, row_number() OVER (PARTITION BY basket_id
                   ORDER BY (one_year_raw IS NULL OR isnan(one_year_raw)), one_year_raw DESC, ord, ticker) AS rank
       FROM r)
SELECT basket_id, rank, ticker, ranked.symbol, n.description, one_year_raw,
       rank = 1 AND one_year_raw IS NOT NULL AND NOT isnan(one_year_raw) AS is_leader
FROM ranked LEFT JOIN fund_names n ON n.symbol = ranked.symbol
