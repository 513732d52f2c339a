-- Distinct feed rows with every price and the volume present.
SELECT DISTINCT * FROM quote_feed
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND adj_close IS NOT NULL AND volume IS NOT NULL
