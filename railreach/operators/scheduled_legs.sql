-- Every ride from a timed call to a later timed call at the terminal (stop '1') on the same trip.
SELECT
    o.trip_id, o.route_id, o.service_id,
    o.stop_id AS origin_stop_id,
    o.stop_sequence AS origin_sequence,
    d.stop_sequence AS terminal_sequence,
    o.departure_min,
    d.arrival_min,
    d.arrival_min - o.departure_min AS travel_min
FROM timetable_calls_clean o
JOIN timetable_calls_clean d ON d.trip_id = o.trip_id AND d.stop_id = '1' AND d.stop_sequence > o.stop_sequence
