-- The first refresh over the whole feed when the stored tables hold the seed files only: members of every
-- basket whose frontier enters a new month, ranked at that month's start.
WITH cleaned AS (
       SELECT file_name, line_no,
              CASE WHEN suffix(t, chr(13)) THEN t[1:length(t) - 1] ELSE t END AS text
       FROM (SELECT file_name, line_no,
                    CASE WHEN line_no = 1 AND prefix(line, chr(65279)) THEN line[2:] ELSE line END AS t
             FROM seed_lines)),
     nonempty AS (SELECT * FROM cleaned WHERE text <> ''),
     data AS (
       SELECT n.file_name, n.line_no, n.text FROM nonempty n
       JOIN (SELECT file_name, min(line_no) AS h FROM nonempty GROUP BY file_name) hd USING (file_name)
       WHERE n.line_no > hd.h),
     fields AS (SELECT file_name, string_split(text, ',') AS v FROM data),
     daily_bars AS (
       SELECT ticker, snap_date, close FROM (
         SELECT file_name[1:length(file_name) - 4] AS ticker,
                TRY_CAST(nullif(v[1], 'null') AS DATE) AS snap_date, TRY_CAST(nullif(v[5], 'null') AS DOUBLE) AS close,
                row_number() OVER (PARTITION BY file_name, TRY_CAST(nullif(v[1], 'null') AS DATE)
                  ORDER BY TRY_CAST(nullif(v[2], 'null') AS DOUBLE) NULLS FIRST, TRY_CAST(nullif(v[3], 'null') AS DOUBLE) NULLS FIRST,
                           TRY_CAST(nullif(v[4], 'null') AS DOUBLE) NULLS FIRST, TRY_CAST(nullif(v[5], 'null') AS DOUBLE) NULLS FIRST,
                           TRY_CAST(nullif(v[6], 'null') AS DOUBLE) NULLS FIRST, TRY_CAST(nullif(v[7], 'null') AS BIGINT) NULLS FIRST) AS rn
         FROM fields WHERE suffix(file_name, '.csv') AND NOT suffix(file_name, '.DIV.csv'))
       WHERE rn = 1 AND snap_date IS NOT NULL),
     dividend_events AS (
       SELECT file_name[1:length(file_name) - 8] AS ticker, TRY_CAST(nullif(v[1], 'null') AS DATE) AS snap_date,
              arg_min(TRY_CAST(nullif(v[2], 'null') AS DOUBLE), COALESCE(TRY_CAST(nullif(v[2], 'null') AS DOUBLE), -1e300)) AS amount
       FROM fields WHERE suffix(file_name, '.DIV.csv') AND TRY_CAST(nullif(v[1], 'null') AS DATE) IS NOT NULL
       GROUP BY ALL),
     latest AS (SELECT ticker, max(snap_date) AS d FROM daily_bars GROUP BY ticker),
     f AS (SELECT min(d) AS f0 FROM latest),
     acc AS (
       SELECT DISTINCT q.* FROM quote_feed q, f
       WHERE q.open IS NOT NULL AND q.high IS NOT NULL AND q.low IS NOT NULL AND q.close IS NOT NULL
         AND q.adj_close IS NOT NULL AND q.volume IS NOT NULL
         AND q.ticker IS NOT NULL AND q.bar_date IS NOT NULL
         AND (f.f0 IS NULL OR q.bar_date >= f.f0 - 7)),
     rounded AS (
       SELECT ticker, bar_date AS snap_date, pulled_at,
              CAST(printf('%.2f', open) AS DOUBLE) + 0.0 AS open,
              CAST(printf('%.2f', high) AS DOUBLE) + 0.0 AS high,
              CAST(printf('%.2f', low) AS DOUBLE) + 0.0 AS low,
              CAST(printf('%.2f', close) AS DOUBLE) + 0.0 AS close,
              CAST(printf('%.2f', adj_close) AS DOUBLE) + 0.0 AS close_adj,
              volume, dividends
       FROM acc),
     new_bars AS (
       SELECT ticker, snap_date, close FROM (
         SELECT r.*, row_number() OVER (PARTITION BY ticker, snap_date
                     ORDER BY pulled_at, open, high, low, close, close_adj, volume) AS rn
         FROM rounded r
         WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = r.ticker AND b.snap_date = r.snap_date))
       WHERE rn = 1),
     new_divs AS (
       SELECT ticker, snap_date, amount FROM (
         SELECT ticker, snap_date, CAST(printf('%.2f', dividends) AS DOUBLE) + 0.0 AS amount,
                row_number() OVER (PARTITION BY ticker, snap_date
                                   ORDER BY pulled_at, CAST(printf('%.2f', dividends) AS DOUBLE)) AS rn
         FROM rounded r
         WHERE dividends > 0
           AND NOT EXISTS (SELECT 1 FROM dividend_events d WHERE d.ticker = r.ticker AND d.snap_date = r.snap_date))
       WHERE rn = 1),
     bars AS (SELECT DISTINCT ticker, snap_date, close FROM (
                SELECT ticker, snap_date, close FROM daily_bars UNION ALL SELECT * FROM new_bars)),
     divs AS (SELECT DISTINCT ticker, snap_date, amount FROM (
                SELECT ticker, snap_date, amount FROM dividend_events UNION ALL SELECT * FROM new_divs)
              WHERE amount IS NOT NULL),
     latest_after AS (SELECT ticker, max(snap_date) AS d FROM bars GROUP BY ticker),
     m AS (SELECT basket_id, ticker, min(ord) AS ord FROM basket_members GROUP BY basket_id, ticker),
     old AS (SELECT m.basket_id, min(l.d) AS old_f FROM m LEFT JOIN latest l USING (ticker) GROUP BY m.basket_id),
     new AS (SELECT m.basket_id, min(l.d) AS new_f FROM m LEFT JOIN latest_after l USING (ticker) GROUP BY m.basket_id),
     rolled AS (
       SELECT basket_id, CAST(date_trunc('month', new_f) AS DATE) AS report_month
       FROM old JOIN new USING (basket_id)
       WHERE old_f IS NOT NULL AND new_f IS NOT NULL AND date_trunc('month', old_f) <> date_trunc('month', new_f)),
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
