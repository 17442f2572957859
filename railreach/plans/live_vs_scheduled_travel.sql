-- Live minutes to the terminal against the fastest timetable ride from the same stop on the same route
-- that runs on the snapshot's New York service date.
WITH feed_day AS (
    SELECT snapshot_id, CAST(timezone('America/New_York', to_timestamp(min(feed_timestamp))) AS DATE) AS service_date
    FROM rt_entities
    GROUP BY snapshot_id
),
fastest AS (
    SELECT a.service_date, l.origin_stop_id, l.route_id, min(l.travel_min) AS scheduled_min
    FROM scheduled_legs l
    JOIN active_services a ON a.service_id = l.service_id
    GROUP BY a.service_date, l.origin_stop_id, l.route_id
)
SELECT
    v.snapshot_id, v.Origin_Stop_ID, v.Line, f.service_date, v.Live_Travel_Min, x.scheduled_min,
    v.Live_Travel_Min - x.scheduled_min AS extra_min
FROM live_travel_times v
JOIN feed_day f ON f.snapshot_id = v.snapshot_id
JOIN fastest x ON x.service_date = f.service_date AND x.origin_stop_id = v.Origin_Stop_ID AND x.route_id = v.Line
