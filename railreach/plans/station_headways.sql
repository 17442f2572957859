-- Scheduled rides toward the terminal per origin stop and departure hour on 2026-03-04 (the job's default
-- date), counting legs whose service runs that day.
SELECT
    l.origin_stop_id AS stop_id,
    CAST(floor(l.departure_min / 60) AS INTEGER) AS hour,
    count(*) AS trains,
    min(l.departure_min) AS first_departure_min,
    max(l.departure_min) AS last_departure_min,
    min(l.travel_min) AS min_travel_min
FROM scheduled_legs l
JOIN active_services a ON a.service_id = l.service_id AND a.service_date = DATE '2026-03-04'
GROUP BY 1, 2
