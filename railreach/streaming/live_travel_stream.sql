-- After all snapshot files have landed, the stored live results equal the live travel times.
SELECT * FROM live_travel_times
