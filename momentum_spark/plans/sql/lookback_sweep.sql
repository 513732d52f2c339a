-- Compounded return of each basket's monthly picks under look-backs of 1 to 12 months, over the months
-- in which all twelve have a pick with a known return, and how often the pick changed between them.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     divs AS (
       SELECT ticker, snap_date, sum(CAST(amount AS DECIMAL(18, 6))) OVER (PARTITION BY ticker ORDER BY snap_date) AS so_far
       FROM (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL)),
     market AS (SELECT DISTINCT CAST(date_trunc('month', snap_date) AS DATE) AS month FROM bars),
     anchors AS (
       SELECT CAST(unnest(generate_series(min(month) - INTERVAL 12 MONTH, max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS anchor
       FROM market),
     priced AS (
       SELECT t.ticker, t.anchor, b.snap_date AS day, b.close
       FROM (SELECT * FROM (SELECT DISTINCT ticker FROM bars), anchors) t
       ASOF LEFT JOIN bars b ON b.ticker = t.ticker AND b.snap_date < t.anchor),
     asof_bars AS (
       SELECT p.*, COALESCE(d.so_far, 0) AS so_far
       FROM priced p ASOF LEFT JOIN divs d ON d.ticker = p.ticker AND d.snap_date <= p.day),
     held AS (
       SELECT ticker, month, held FROM (
         SELECT s.ticker, s.anchor AS month,
                (e.close / NULLIF(s.close - CAST(e.so_far - s.so_far AS DOUBLE), 0) - 1) * 100 AS held
         FROM asof_bars s JOIN asof_bars e ON e.ticker = s.ticker AND e.anchor = s.anchor + INTERVAL 1 MONTH AND e.day >= s.anchor)
       WHERE held IS NOT NULL AND NOT isnan(held)),
     past AS (
       SELECT ticker, month, lookback, value FROM (
         SELECT e.ticker, e.anchor AS month, l.lookback,
                (e.close / NULLIF(s.close - CAST(e.so_far - s.so_far AS DOUBLE), 0) - 1) * 100 AS value
         FROM asof_bars e, (SELECT unnest(range(1, 13)) AS lookback) l, asof_bars s
         WHERE s.ticker = e.ticker AND s.anchor = CAST(e.anchor - to_months(CAST(l.lookback AS INTEGER)) AS DATE))
       WHERE value IS NOT NULL AND NOT isnan(value) AND month IN (SELECT month FROM market)),
     m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker),
     picks AS (
       SELECT p.basket_id, p.month, p.lookback, p.ticker, h.held
       FROM (SELECT m.basket_id, t.month, t.lookback, m.ticker,
                    row_number() OVER (PARTITION BY m.basket_id, t.month, t.lookback ORDER BY t.value DESC, m.ord) AS place
             FROM m JOIN past t USING (ticker)) p
       LEFT JOIN held h ON h.ticker = p.ticker AND h.month = p.month
       WHERE p.place = 1),
     whole AS (SELECT basket_id, month FROM picks GROUP BY basket_id, month HAVING count(held) = 12),
     ordered AS (
       SELECT p.*, lag(p.ticker) OVER (PARTITION BY p.basket_id, p.lookback ORDER BY p.month) AS before
       FROM picks p JOIN whole USING (basket_id, month))
SELECT basket_id, CAST(lookback AS INTEGER) AS lookback, count(*) AS months, 100 * (product(1 + held / 100) - 1) AS rule_return,
       count(*) FILTER (WHERE before <> ticker) AS switches
FROM ordered GROUP BY basket_id, lookback
