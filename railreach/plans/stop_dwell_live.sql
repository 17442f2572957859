-- Seconds between arrival and departure per stop and line, from each call's newest update that states both.
WITH calls AS (
    SELECT stop_id, route_id AS Line, departure_time - arrival_time AS dwell
    FROM (SELECT DISTINCT * FROM rt_updates)
    WHERE trip_id <> '' AND arrival_time <> 0 AND departure_time <> 0 AND departure_time >= arrival_time
    QUALIFY row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence ORDER BY feed_timestamp DESC, update_id DESC) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY stop_id, Line ORDER BY dwell) AS place, count(*) OVER (PARTITION BY stop_id, Line) AS n
    FROM calls
)
SELECT stop_id, Line, count(*) AS calls, avg(dwell) AS mean_dwell_s,
       min(CASE WHEN place = (n + 1) // 2 THEN dwell END) AS median_dwell_s, max(dwell) AS max_dwell_s
FROM placed
GROUP BY stop_id, Line
