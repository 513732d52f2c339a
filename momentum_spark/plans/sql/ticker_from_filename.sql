-- Ticker and kind of every seed file name.
SELECT file_name,
       CASE WHEN suffix(file_name, '.DIV.csv') THEN file_name[1:length(file_name) - 8]
            WHEN suffix(file_name, '.csv') THEN file_name[1:length(file_name) - 4] END AS ticker,
       suffix(file_name, '.DIV.csv') AS is_dividend
FROM (SELECT DISTINCT file_name FROM seed_lines)
