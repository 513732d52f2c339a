-- The nine definitions ranked by mean absolute error over all compared months.
WITH e AS (
SELECT g.ticker, g.month, g."window", g.basis, g.total_return AS computed_return, p.published_return,
       round_even((g.total_return - p.published_return) * 10, 0) / 10 + 0.0 AS error
FROM (
WITH bars AS (SELECT DISTINCT ticker, snap_date, close, close_adj FROM daily_bars),
divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
m AS (SELECT ticker, CAST(date_trunc('month', snap_date) AS DATE) AS month, min(snap_date) AS first_date,
             max(snap_date) AS last_date FROM bars GROUP BY ALL),
pairs AS (
  SELECT e.ticker, e.month, e.last_date AS end_date, p.first_date AS fl_start, p.last_date AS ll_start,
    (SELECT min(b.snap_date) FROM bars b WHERE b.ticker = e.ticker
       AND b.snap_date >= CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS nf_start
  FROM m e JOIN m p ON p.ticker = e.ticker AND p.month = CAST(e.month - INTERVAL 12 MONTH AS DATE)),
w AS (
  SELECT ticker, month, 'first_last' AS "window", fl_start AS start_date, end_date FROM pairs
  UNION ALL SELECT ticker, month, 'last_last', ll_start, end_date FROM pairs
  UNION ALL SELECT ticker, month, 'next_first', nf_start, end_date FROM pairs),
v AS (
  SELECT w.*, s.close AS sc, s.close_adj AS sa, e.close AS ec, e.close_adj AS ea,
    COALESCE((SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
              WHERE d.ticker = w.ticker AND d.snap_date >= w.start_date AND d.snap_date <= w.end_date), 0) AS dv
  FROM w JOIN bars s ON s.ticker = w.ticker AND s.snap_date = w.start_date
         JOIN bars e ON e.ticker = w.ticker AND e.snap_date = w.end_date)
SELECT ticker, month, "window", 'close' AS basis, start_date, end_date, (ec / NULLIF(sc, 0) - 1) * 100 AS total_return FROM v
UNION ALL SELECT ticker, month, "window", 'close_adj', start_date, end_date, (ea / NULLIF(sa, 0) - 1) * 100 FROM v
UNION ALL SELECT ticker, month, "window", 'close_dividends', start_date, end_date, (ec / NULLIF(sc - dv, 0) - 1) * 100 FROM v
) g
JOIN (
SELECT DISTINCT ticker, CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month, monthly_return AS published_return
FROM published_returns
WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
) p ON p.ticker = g.ticker AND p.month = g.month
WHERE g.total_return IS NOT NULL AND p.published_return IS NOT NULL
),
     per AS (SELECT "window", basis, count(*) AS months, avg(abs(computed_return - published_return)) AS mean_abs_error,
                    avg(computed_return - published_return) AS mean_error FROM e GROUP BY "window", basis)
SELECT *, row_number() OVER (ORDER BY mean_abs_error,
          list_position(['first_last', 'last_last', 'next_first'], "window"),
          list_position(['close', 'close_adj', 'close_dividends'], basis)) AS rank
FROM per
