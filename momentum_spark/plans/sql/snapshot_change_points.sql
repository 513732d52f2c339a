-- Readings that are a fund's first or differ from its previous reading (time order, then return
-- descending with NULL last; exact repeats once; NULL equal to NULL).
WITH r AS (SELECT DISTINCT etf, pull_timestamp, return FROM return_snapshots),
     o AS (
       SELECT *, lag(return) OVER w AS previous_return, row_number() OVER w = 1 AS is_first
       FROM r WINDOW w AS (PARTITION BY etf ORDER BY pull_timestamp, return DESC NULLS LAST))
SELECT etf, pull_timestamp, return, previous_return, is_first
FROM o WHERE is_first OR return IS DISTINCT FROM previous_return
