-- Published monthly one-year returns, one per (ticker, month), with the yyyy-MM text as its first day.
SELECT DISTINCT ticker, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month, monthly_return AS published_return
FROM published_returns
WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
