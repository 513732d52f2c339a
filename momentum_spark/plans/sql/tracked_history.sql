-- Snapshot rows, repeats kept, of funds held in some basket.
SELECT s.* FROM return_snapshots s WHERE s.etf IN (SELECT ticker FROM basket_members)
