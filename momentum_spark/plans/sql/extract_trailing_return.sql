-- oneYear.raw of the JSON text cut from 17 characters after the first marker through the first '}}'.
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
       FROM obj)
SELECT page_id, one_year_raw, one_year_raw IS NOT NULL AS parse_ok FROM parsed
