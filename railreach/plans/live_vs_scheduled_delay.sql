-- Each trip's current predicted terminal time against its timetable time on that service date. The
-- timetable instant is New York local noon of start_date minus 12 hours plus the clock, so clocks past
-- 24:00 fall on the next day and daylight-saving days come out right.
WITH predicted AS (
    SELECT start_date, trip_id, coalesce(predicted_arrival, predicted_departure) AS predicted_epoch
    FROM latest_stop_predictions
    WHERE stop_id = '1' AND coalesce(predicted_arrival, predicted_departure) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start_date, trip_id ORDER BY stop_sequence DESC) = 1
),
calls AS (
    SELECT trip_id, route_id, arrival_min FROM timetable_calls_clean WHERE stop_id = '1'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence DESC) = 1
),
paired AS (
    SELECT
        p.start_date, p.trip_id, c.route_id,
        CAST(epoch(timezone('America/New_York',
                            CAST(try_strptime(p.start_date, '%Y%m%d') AS TIMESTAMP) + INTERVAL 12 HOUR)) AS BIGINT)
            - 43200 + CAST(round(c.arrival_min * 60) AS BIGINT) AS scheduled_epoch,
        p.predicted_epoch
    FROM predicted p
    JOIN calls c ON p.trip_id = c.trip_id
)
SELECT start_date, trip_id, route_id, scheduled_epoch, predicted_epoch,
       (predicted_epoch - scheduled_epoch) / 60.0 AS delay_min
FROM paired
WHERE scheduled_epoch IS NOT NULL
