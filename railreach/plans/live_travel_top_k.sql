-- The fifteen fastest live origins per snapshot: live rows ranked below 15.
SELECT * FROM live_travel_times WHERE rank < 15
