-- Per basket at run time 2026-07-11 00:00: any member whose latest page reading differs from its
-- latest stored snapshot (or has none), and the member with the highest current reading.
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
         SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
         FROM parsed WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) < TIMESTAMP '2026-07-11 00:00:00')
       WHERE rn = 1),
     stored AS (
       SELECT etf, return FROM (
         SELECT *, row_number() OVER (PARTITION BY etf ORDER BY pull_timestamp DESC, return DESC NULLS LAST) AS rn
         FROM return_snapshots WHERE pull_timestamp < TIMESTAMP '2026-07-11 00:00:00')
       WHERE rn = 1),
     m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker),
     r AS (
       SELECT m.*, l.one_year_raw, s.etf IS NOT NULL AS has_stored, s.return AS stored
       FROM m
       LEFT JOIN latest l ON l.url = 'https://finance.example.com/quote/' || m.ticker || '/performance?p=' || m.ticker
       LEFT JOIN stored s ON s.etf = m.ticker),
     lead AS (
       SELECT basket_id, ticker AS leader, one_year_raw AS leader_reading FROM (
         SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY one_year_raw DESC, ord) AS rn
         FROM r WHERE one_year_raw IS NOT NULL AND NOT isnan(one_year_raw))
       WHERE rn = 1)
SELECT r.basket_id, bool_or(NOT has_stored OR one_year_raw IS DISTINCT FROM stored) AS changed,
       any_value(lead.leader) AS leader, any_value(lead.leader_reading) AS leader_reading
FROM r LEFT JOIN lead USING (basket_id)
GROUP BY r.basket_id
