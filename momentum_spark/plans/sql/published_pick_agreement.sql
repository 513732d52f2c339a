-- Picks by computed one-year returns against picks by each fund's last published reading of the month.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     divs AS (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events WHERE amount IS NOT NULL),
     published AS (
       SELECT etf AS ticker, CAST(date_trunc('month', pull_timestamp) AS DATE) AS month, "return" * 100 AS published
       FROM return_snapshots WHERE "return" IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY etf, date_trunc('month', pull_timestamp) ORDER BY pull_timestamp DESC, "return" DESC) = 1),
     w AS (
       SELECT p.*,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = p.ticker AND b.snap_date < CAST(p.month - INTERVAL 12 MONTH AS DATE)) AS start_date,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = p.ticker AND b.snap_date < p.month) AS end_date
       FROM published p),
     v AS (
       SELECT w.*, (e.close / NULLIF(s.close - COALESCE((
                SELECT CAST(SUM(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE) FROM divs d
                WHERE d.ticker = w.ticker AND d.snap_date > w.start_date AND d.snap_date <= w.end_date), 0), 0) - 1) * 100 AS computed
       FROM w JOIN bars s ON s.ticker = w.ticker AND s.snap_date = w.start_date
              JOIN bars e ON e.ticker = w.ticker AND e.snap_date = w.end_date
       WHERE w.end_date >= w.month - INTERVAL 1 MONTH),
     rows_ AS (
       SELECT m.basket_id, m.ord, v.* FROM v
       JOIN (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker) m USING (ticker)
       WHERE computed IS NOT NULL AND NOT isnan(computed) AND NOT isnan(published)),
     best AS (
       SELECT *, row_number() OVER (PARTITION BY basket_id, month ORDER BY computed DESC, ord) AS c,
              row_number() OVER (PARTITION BY basket_id, month ORDER BY published DESC, ord) AS p
       FROM rows_)
SELECT basket_id, month, count(*) AS members, max(ticker) FILTER (WHERE c = 1) AS computed_leader,
       max(ticker) FILTER (WHERE p = 1) AS published_leader,
       max(ticker) FILTER (WHERE c = 1) = max(ticker) FILTER (WHERE p = 1) AS agree,
       max(computed) FILTER (WHERE c = 1) - max(computed) FILTER (WHERE p = 1) AS return_given_up,
       max(abs(computed - published)) AS max_gap
FROM best GROUP BY basket_id, month HAVING count(*) >= 2
