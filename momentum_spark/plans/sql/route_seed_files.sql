-- Per ticker: its price file, optional dividend file and their data-line counts.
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
     files AS (
       SELECT file_name, suffix(file_name, '.DIV.csv') AS is_div,
              CASE WHEN suffix(file_name, '.DIV.csv') THEN file_name[1:length(file_name) - 8]
                   WHEN suffix(file_name, '.csv') THEN file_name[1:length(file_name) - 4] END AS ticker
       FROM (SELECT DISTINCT file_name FROM seed_lines)),
     counts AS (SELECT file_name, count(*) AS n FROM data GROUP BY file_name)
SELECT ticker,
       max(CASE WHEN NOT is_div THEN file_name END) AS price_file,
       max(CASE WHEN is_div THEN file_name END) AS dividend_file,
       sum(CASE WHEN NOT is_div THEN coalesce(n, 0) ELSE 0 END) AS price_rows,
       sum(CASE WHEN is_div THEN coalesce(n, 0) ELSE 0 END) AS dividend_rows
FROM files LEFT JOIN counts USING (file_name)
WHERE ticker IS NOT NULL
GROUP BY ticker
