-- Terminal punctuality per service date and route: trips, trips at most five minutes late, mean and worst delay.
SELECT
    d.start_date, d.route_id, r.route_long_name AS Line,
    count(*) AS trips,
    count(*) FILTER (WHERE d.delay_min <= 5) AS on_time,
    avg(d.delay_min) AS mean_delay_min,
    max(d.delay_min) AS max_delay_min
FROM live_vs_scheduled_delay d
LEFT JOIN routes r ON r.route_id = d.route_id
GROUP BY d.start_date, d.route_id, r.route_long_name
