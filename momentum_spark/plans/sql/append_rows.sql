-- The snapshot history appended twice to a new table: every row exactly twice as often.
SELECT * FROM return_snapshots UNION ALL SELECT * FROM return_snapshots
