-- Distinct timetable calls left out of the typed calls: calls of trips missing from trips, and calls
-- whose arrival or departure clock is missing or unreadable.
WITH calls AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id, arrival_time, departure_time FROM stop_times
),
checked AS (
    SELECT
        c.*,
        EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = c.trip_id) AS known,
        regexp_full_match(regexp_replace(c.arrival_time, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'),
                          '[0-9]+:[0-9]{1,2}:[0-9]{1,2}') AS arrival_ok,
        regexp_full_match(regexp_replace(c.departure_time, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'),
                          '[0-9]+:[0-9]{1,2}:[0-9]{1,2}') AS departure_ok
    FROM calls c
)
SELECT
    trip_id, stop_sequence, stop_id, arrival_time, departure_time,
    CASE WHEN NOT known THEN 'unknown_trip' ELSE 'untimed' END AS reason
FROM checked
WHERE NOT known OR NOT coalesce(arrival_ok, false) OR NOT coalesce(departure_ok, false)
