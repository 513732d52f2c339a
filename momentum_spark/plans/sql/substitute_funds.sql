-- For every tracked fund, the three funds with a return in the newest month whose monthly returns
-- correlate most with its own, over at least 24 common months.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     divs AS (
       SELECT ticker, snap_date, sum(CAST(amount AS DECIMAL(18, 6))) OVER (PARTITION BY ticker ORDER BY snap_date) AS so_far
       FROM (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL)),
     anchors AS (
       SELECT CAST(unnest(generate_series(date_trunc('month', min(snap_date)), date_trunc('month', max(snap_date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS anchor
       FROM bars),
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
     trading AS (SELECT ticker FROM held WHERE month = (SELECT date_trunc('month', max(snap_date)) FROM bars)),
     pairs AS (
       SELECT a.ticker, b.ticker AS substitute, corr(a.held, b.held) AS correlation, avg(abs(a.held - b.held)) AS mean_gap, count(*) AS months
       FROM held a JOIN held b ON a.month = b.month AND a.ticker <> b.ticker
       WHERE a.ticker IN (SELECT ticker FROM basket_members) AND b.ticker IN (SELECT ticker FROM trading)
       GROUP BY a.ticker, b.ticker
       HAVING count(*) >= 24 AND min(a.held) < max(a.held) AND min(b.held) < max(b.held)),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, substitute) AS rank FROM pairs)
SELECT ticker, rank, substitute, correlation, mean_gap, months FROM ranked WHERE rank <= 3
