-- Distinct scheduled trips per running date, route (null kept) and direction, with the line's name.
SELECT
    a.service_date,
    t.route_id,
    r.route_long_name AS Line,
    t.direction_id,
    count(DISTINCT t.trip_id) AS trips
FROM active_services a
JOIN trips t ON t.service_id = a.service_id
LEFT JOIN routes r ON r.route_id = t.route_id
GROUP BY a.service_date, t.route_id, r.route_long_name, t.direction_id
