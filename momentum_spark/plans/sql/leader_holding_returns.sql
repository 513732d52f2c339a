-- Each basket's monthly pick held over the month it was picked for: the fund's total return from its last
-- bar before the month start to its last bar before the next month start, and the compounded growth.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
     anchors AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(snap_date)) FROM daily_bars), (SELECT date_trunc('month', max(snap_date)) + INTERVAL 1 MONTH FROM daily_bars), INTERVAL 1 MONTH)) AS DATE) AS anchor),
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
     picks AS (SELECT basket_id, month, leader, total_return AS trailing_return FROM lead WHERE rn = 1),
     h AS (
       SELECT p.*,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = p.leader AND b.snap_date < p.month) AS held_from,
         (SELECT max(b.snap_date) FROM bars b
          WHERE b.ticker = p.leader AND b.snap_date < CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS held_to
       FROM picks p),
     hv AS (
       SELECT h.*, s.close AS sc, e.close AS ec,
         CASE WHEN h.held_from IS NULL THEN NULL ELSE COALESCE((
           SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
           WHERE d.ticker = h.leader AND d.snap_date > h.held_from AND d.snap_date <= h.held_to), 0) END AS dv
       FROM h
       LEFT JOIN bars s ON s.ticker = h.leader AND s.snap_date = h.held_from
       LEFT JOIN bars e ON e.ticker = h.leader AND e.snap_date = h.held_to),
     hr AS (SELECT *, CASE WHEN held_to > held_from THEN (ec / NULLIF(sc - dv, 0) - 1) * 100 END AS holding_return FROM hv)
SELECT basket_id, month, leader, trailing_return, held_from, held_to, holding_return,
       coalesce(product(1 + holding_return / 100) OVER (PARTITION BY basket_id ORDER BY month
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS growth
FROM hr
