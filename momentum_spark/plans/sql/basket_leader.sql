-- Each basket's rank-1 member when its return is a real number, with its display symbol.
SELECT basket_id, CASE WHEN is_leader THEN ticker END AS leader,
       CASE WHEN is_leader THEN CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END END AS leader_symbol,
       CASE WHEN is_leader THEN total_return END AS leader_return
FROM (
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
     latest AS (SELECT ticker, max(snap_date) AS d FROM daily_bars GROUP BY ticker),
     m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker),
     fr AS (SELECT m.basket_id, min(l.d) AS frontier FROM m LEFT JOIN latest l USING (ticker) GROUP BY m.basket_id),
     rolled AS (SELECT basket_id, CAST(date_trunc('month', frontier) AS DATE) AS report_month FROM fr WHERE frontier IS NOT NULL),
     w AS (
       SELECT m.basket_id, m.ticker, m.ord, r.report_month,
         (SELECT max(b.snap_date) FROM bars b
          WHERE b.ticker = m.ticker AND b.snap_date < CAST(r.report_month - INTERVAL 12 MONTH AS DATE)) AS start_date,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = m.ticker AND b.snap_date < r.report_month) AS end_date
       FROM m JOIN rolled r USING (basket_id)),
     v AS (
       SELECT w.*, s.close AS start_close, e.close AS end_close,
         CASE WHEN w.start_date IS NULL THEN NULL ELSE COALESCE((
           SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
           WHERE d.ticker = w.ticker AND d.snap_date > w.start_date AND d.snap_date <= w.end_date), 0) END AS dividends
       FROM w
       LEFT JOIN bars s ON s.ticker = w.ticker AND s.snap_date = w.start_date
       LEFT JOIN bars e ON e.ticker = w.ticker AND e.snap_date = w.end_date),
     x AS (SELECT *, (end_close / NULLIF(start_close - dividends, 0) - 1) * 100 AS total_return FROM v),
     ranked AS (
       SELECT *, row_number() OVER (PARTITION BY basket_id
                   ORDER BY (total_return IS NULL OR isnan(total_return)), total_return DESC, ord, ticker) AS rank
       FROM x)
SELECT basket_id, report_month, rank, ticker, start_date, end_date, dividends, total_return,
       rank = 1 AND total_return IS NOT NULL AND NOT isnan(total_return) AS is_leader
FROM ranked
) WHERE rank = 1
