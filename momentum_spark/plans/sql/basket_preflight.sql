-- Everything that would break or distort a basket's next report, one row per member and issue.
WITH bars AS (SELECT DISTINCT ticker, snap_date, close FROM daily_bars),
     l AS (SELECT ticker, max(snap_date) AS latest FROM bars GROUP BY ticker),
     m AS (
       SELECT basket_id, ticker, count(DISTINCT ord) AS times,
              CASE WHEN length(ticker) > 3 AND substr(ticker, length(ticker) - 2, 1) = '.' THEN left(ticker, length(ticker) - 3) ELSE ticker END AS symbol
       FROM basket_members GROUP BY basket_id, ticker),
     f AS (SELECT basket_id, min(latest) AS frontier, max(latest) AS newest FROM m LEFT JOIN l USING (ticker) GROUP BY basket_id),
     w AS (
       SELECT m.*, l.latest, f.frontier, f.newest,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = m.ticker AND b.snap_date < date_trunc('month', f.frontier) - INTERVAL 12 MONTH) AS start_date,
         (SELECT max(b.snap_date) FROM bars b WHERE b.ticker = m.ticker AND b.snap_date < date_trunc('month', f.frontier)) AS end_date
       FROM m JOIN f USING (basket_id) LEFT JOIN l USING (ticker))
SELECT basket_id, ticker, 'no_prices' AS issue FROM w WHERE latest IS NULL
UNION ALL SELECT basket_id, ticker, 'listed_twice' FROM w WHERE times > 1
UNION ALL SELECT basket_id, ticker, 'stale' FROM w WHERE latest = frontier AND frontier < newest
UNION ALL SELECT basket_id, ticker, 'short_history' FROM w WHERE latest IS NOT NULL AND frontier IS NOT NULL AND start_date IS NULL
UNION ALL SELECT basket_id, ticker, 'missing_close' FROM w WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND EXISTS (
            SELECT 1 FROM bars b WHERE b.ticker = w.ticker AND b.snap_date IN (w.start_date, w.end_date) AND (b.close IS NULL OR isnan(b.close)))
UNION ALL SELECT basket_id, ticker, 'no_dividends' FROM w WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM dividend_events d
            WHERE d.ticker = w.ticker AND d.amount IS NOT NULL AND d.snap_date > w.start_date AND d.snap_date <= w.end_date)
UNION ALL SELECT basket_id, ticker, 'no_description' FROM w WHERE symbol NOT IN (SELECT symbol FROM fund_names)
UNION ALL SELECT basket_id, ticker, 'shared_symbol' FROM w
          WHERE EXISTS (SELECT 1 FROM m o WHERE o.basket_id = w.basket_id AND o.symbol = w.symbol AND o.ticker <> w.ticker)
