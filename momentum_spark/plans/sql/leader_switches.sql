-- Months where a basket's pick differs from its previous present month's pick.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
     anchors AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS anchor),
     w AS (
       SELECT t.ticker, a.anchor,
         (SELECT max(b.snap_date) FROM bars b
          WHERE b.ticker = t.ticker AND b.snap_date < CAST(a.anchor - INTERVAL 12 MONTH AS DATE)) AS start_date,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = t.ticker AND b.snap_date < a.anchor) AS end_date
       FROM (SELECT DISTINCT ticker FROM daily_bars) t, anchors a),
     v AS (
       SELECT w.*, s.close AS start_close, e.close AS end_close,
         CASE WHEN w.start_date IS NULL THEN NULL ELSE COALESCE((
           SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
           WHERE d.ticker = w.ticker AND d.snap_date > w.start_date AND d.snap_date <= w.end_date), 0) END AS dividends
       FROM w
       LEFT JOIN bars s ON s.ticker = w.ticker AND s.snap_date = w.start_date
       LEFT JOIN bars e ON e.ticker = w.ticker AND e.snap_date = w.end_date),
     x AS (SELECT *, (end_close / NULLIF(start_close - dividends, 0) - 1) * 100 AS total_return FROM v
           WHERE start_date IS NOT NULL),
     m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker),
     lead AS (
       SELECT m.basket_id, x.anchor AS month, m.ticker AS leader, x.total_return,
              row_number() OVER (PARTITION BY m.basket_id, x.anchor ORDER BY x.total_return DESC, m.ord) AS rn
       FROM m JOIN x USING (ticker)
       WHERE x.total_return IS NOT NULL AND NOT isnan(x.total_return)),
     picks AS (SELECT basket_id, month, leader, total_return,
                      lag(leader) OVER (PARTITION BY basket_id ORDER BY month) AS previous_leader
               FROM lead WHERE rn = 1)
SELECT basket_id, month, previous_leader, leader, total_return FROM picks
WHERE previous_leader IS NOT NULL AND previous_leader <> leader
