-- Each fund's latest reading on 2026-07-10 against its latest reading before that day.
WITH r AS (SELECT DISTINCT etf, pull_timestamp, return FROM return_snapshots),
     cur AS (SELECT etf, return FROM (
               SELECT *, row_number() OVER (PARTITION BY etf ORDER BY pull_timestamp DESC, return DESC NULLS LAST) AS rn
               FROM r WHERE CAST(pull_timestamp AS DATE) = DATE '2026-07-10') WHERE rn = 1),
     old AS (SELECT etf, return FROM (
               SELECT *, row_number() OVER (PARTITION BY etf ORDER BY pull_timestamp DESC, return DESC NULLS LAST) AS rn
               FROM r WHERE CAST(pull_timestamp AS DATE) < DATE '2026-07-10') WHERE rn = 1)
SELECT cur.etf, cur.return AS current_return, old.return AS previous_return, old.etf IS NOT NULL AS has_history,
       old.etf IS NULL OR cur.return IS DISTINCT FROM old.return AS differs
FROM cur LEFT JOIN old USING (etf)
