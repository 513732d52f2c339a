-- Days on which the dividends stored between two bars differ by more than 0.05 from what the adjusted closes imply.
WITH bars AS (
       SELECT DISTINCT ticker, snap_date, close, close_adj FROM daily_bars
       WHERE close > 0 AND close_adj > 0 AND NOT isnan(close) AND NOT isnan(close_adj)),
     pairs AS (
       SELECT *, lag(snap_date) OVER w AS previous_date, lag(close) OVER w AS c, lag(close_adj) OVER w AS a
       FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY snap_date)),
     both_ AS (
       SELECT ticker, snap_date, previous_date, c - a * close / close_adj AS implied, COALESCE((
                SELECT CAST(sum(CAST(d.amount AS DECIMAL(18, 6))) AS DOUBLE)
                FROM (SELECT DISTINCT ticker, snap_date, amount FROM dividend_events) d
                WHERE d.ticker = p.ticker AND d.snap_date > p.previous_date AND d.snap_date <= p.snap_date), 0) AS stored
       FROM pairs p WHERE previous_date IS NOT NULL)
SELECT *, CASE WHEN stored = 0 AND implied > 0 THEN 'missing'
               WHEN stored <> 0 AND abs(implied) <= 0.05 THEN 'unexpected' ELSE 'wrong_amount' END AS kind
FROM both_ WHERE abs(implied - stored) > 0.05
