-- Each fund's last reading: greatest timestamp, then highest return, NULL last.
SELECT etf, pull_timestamp, return FROM (
  SELECT *, row_number() OVER (PARTITION BY etf ORDER BY pull_timestamp DESC, return DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT etf, pull_timestamp, return FROM return_snapshots))
WHERE rn = 1
