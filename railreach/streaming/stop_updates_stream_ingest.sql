-- After all snapshot files have landed, the stored stop updates equal the flattened snapshots.
SELECT * FROM stop_updates_flatten
