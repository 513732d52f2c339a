-- Every feed row in the stored bar layout.
SELECT ticker, bar_date AS snap_date, open, high, low, close, adj_close AS close_adj, volume
FROM quote_feed
