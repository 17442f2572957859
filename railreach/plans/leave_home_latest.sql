-- The latest time to leave home per valid request: over every leg that reaches the terminal by the deadline (services of
-- the target date, and of the day before shifted back), departure minus the drive minus five minutes.
WITH origins AS (
    SELECT d.request_id, d.target_date, d.deadline_min, g.lat_e6 AS o_lat, g.lon_e6 AS o_lon
    FROM request_deadline d
    JOIN geocode_gazetteer g ON d.address_key = g.address_key
    WHERE d.reason IS NULL
),
candidates AS (
    SELECT p.target_date, p.deadline_min, l.origin_stop_id AS stop_id, l.trip_id, l.route_id,
           l.departure_min - 1440 * s.shift AS dep, l.arrival_min - 1440 * s.shift AS arr
    FROM (SELECT DISTINCT target_date, deadline_min FROM origins) p
    CROSS JOIN (VALUES (0), (1)) s(shift)
    JOIN active_services a ON a.service_date = p.target_date - s.shift
    JOIN scheduled_legs l ON l.service_id = a.service_id AND l.arrival_min - 1440 * s.shift <= p.deadline_min
),
per_stop AS (
    SELECT c.*, s.stop_name, CAST(round(s.stop_lat * 1000000) AS BIGINT) AS d_lat, CAST(round(s.stop_lon * 1000000) AS BIGINT) AS d_lon
    FROM candidates c
    JOIN stops s ON s.stop_id = c.stop_id AND s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_date, deadline_min, c.stop_id ORDER BY dep DESC, arr, trip_id) = 1
),
chosen AS (
    SELECT o.request_id, p.*, l.duration_s, p.dep - l.duration_s / 60.0 - 5 AS leave_home_min,
           CAST(printf('%.28f', l.duration_s / 60.0) AS DECIMAL(38, 28)) * 10 AS drive10
    FROM origins o
    JOIN drive_legs_latest l ON l.origin_lat_e6 = o.o_lat AND l.origin_lon_e6 = o.o_lon
    JOIN per_stop p ON p.target_date = o.target_date AND p.deadline_min = o.deadline_min
                   AND p.d_lat = l.dest_lat_e6 AND p.d_lon = l.dest_lon_e6
    QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY leave_home_min DESC, p.arr, p.stop_id, p.trip_id) = 1
)
SELECT
    c.request_id, c.stop_id, c.stop_name AS Station, r.route_long_name AS Line, c.trip_id, c.leave_home_min,
    strftime(TIMESTAMP '2000-01-05' + to_minutes(CAST(floor(c.leave_home_min) AS BIGINT)), '%H:%M') AS Leave_Home,
    CAST(CASE WHEN drive10 - floor(drive10) = 0.5 THEN (floor(drive10) + floor(drive10) % 2) / 10.0
              ELSE round(drive10, 0) / 10.0 END AS DOUBLE) AS Drive_Min,
    strftime(TIMESTAMP '2000-01-05' + to_minutes(CAST(floor(c.dep) AS BIGINT)), '%H:%M') AS Scheduled_Departure,
    strftime(TIMESTAMP '2000-01-05' + to_minutes(CAST(floor(c.arr) AS BIGINT)), '%H:%M') AS Scheduled_Arrival
FROM chosen c
LEFT JOIN routes r ON r.route_id = c.route_id
