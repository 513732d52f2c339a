-- Typed bars of every seed price file: header, empty lines, byte-order mark and carriage returns dropped.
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
     f AS (SELECT file_name, string_split(text, ',') AS v FROM data
           WHERE suffix(file_name, '.csv') AND NOT suffix(file_name, '.DIV.csv'))
SELECT file_name[1:length(file_name) - 4] AS ticker,
       TRY_CAST(nullif(v[1], 'null') AS DATE) AS snap_date,
       TRY_CAST(nullif(v[2], 'null') AS DOUBLE) AS open,
       TRY_CAST(nullif(v[3], 'null') AS DOUBLE) AS high,
       TRY_CAST(nullif(v[4], 'null') AS DOUBLE) AS low,
       TRY_CAST(nullif(v[5], 'null') AS DOUBLE) AS close,
       TRY_CAST(nullif(v[6], 'null') AS DOUBLE) AS close_adj,
       TRY_CAST(nullif(v[7], 'null') AS BIGINT) AS volume
FROM f
