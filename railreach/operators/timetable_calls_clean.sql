-- Distinct timed calls of known trips: clock texts (hours may pass 23) to minutes after service-day
-- midnight, with 'HH:MM' labels of the whole minutes, and the trip's route and service.
WITH calls AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id, arrival_time, departure_time FROM stop_times
),
typed AS (
    SELECT
        c.trip_id, c.stop_sequence, c.stop_id, t.route_id, t.service_id,
        regexp_replace(c.arrival_time, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS a,
        regexp_replace(c.departure_time, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS d
    FROM calls c
    JOIN trips t ON c.trip_id = t.trip_id
),
minutes AS (
    SELECT
        trip_id, stop_sequence, stop_id, route_id, service_id,
        CASE WHEN regexp_full_match(a, '[0-9]+:[0-9]{1,2}:[0-9]{1,2}')
             THEN CAST(split_part(a, ':', 1) AS DOUBLE) * 60 + CAST(split_part(a, ':', 2) AS DOUBLE)
                  + CAST(split_part(a, ':', 3) AS DOUBLE) / 60.0 END AS arrival_min,
        CASE WHEN regexp_full_match(d, '[0-9]+:[0-9]{1,2}:[0-9]{1,2}')
             THEN CAST(split_part(d, ':', 1) AS DOUBLE) * 60 + CAST(split_part(d, ':', 2) AS DOUBLE)
                  + CAST(split_part(d, ':', 3) AS DOUBLE) / 60.0 END AS departure_min
    FROM typed
)
SELECT
    trip_id, stop_sequence, stop_id, route_id, service_id, arrival_min, departure_min,
    printf('%02d:%02d', CAST(floor(floor(arrival_min) / 60) AS BIGINT), CAST(floor(arrival_min) AS BIGINT) % 60)
        AS arrival_label,
    printf('%02d:%02d', CAST(floor(floor(departure_min) / 60) AS BIGINT), CAST(floor(departure_min) AS BIGINT) % 60)
        AS departure_label
FROM minutes
WHERE arrival_min IS NOT NULL AND departure_min IS NOT NULL
