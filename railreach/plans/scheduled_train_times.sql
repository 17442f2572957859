-- Each station's last train reaching the terminal (stop '1') by each valid request's date and arrive-by
-- minute: legs of services running that day, plus the previous service day's legs shifted back 1440
-- minutes; the latest arrival at or before the deadline wins, then the later departure, then the smaller trip.
WITH pairs AS (
    SELECT DISTINCT target_date, deadline_min FROM request_deadline WHERE reason IS NULL
),
wanted AS (
    SELECT DISTINCT target_date, 0 AS shift, target_date AS service_date FROM pairs
    UNION ALL
    SELECT DISTINCT target_date, 1 AS shift, CAST(target_date - INTERVAL 1 DAY AS DATE) AS service_date FROM pairs
),
weekly AS (
    SELECT w.target_date, w.shift, w.service_date, c.service_id
    FROM wanted w
    JOIN service_calendar c
      ON w.service_date BETWEEN CAST(strptime(c.start_date, '%Y%m%d') AS DATE) AND CAST(strptime(c.end_date, '%Y%m%d') AS DATE)
     AND CASE isodow(w.service_date)
             WHEN 1 THEN c.monday WHEN 2 THEN c.tuesday WHEN 3 THEN c.wednesday WHEN 4 THEN c.thursday
             WHEN 5 THEN c.friday WHEN 6 THEN c.saturday ELSE c.sunday END = 1
),
exceptions AS (
    SELECT DISTINCT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS service_date, exception_type
    FROM calendar_dates
),
running AS (
    SELECT DISTINCT target_date, shift, service_id FROM (
        SELECT target_date, shift, service_date, service_id FROM weekly
        UNION ALL
        SELECT w.target_date, w.shift, w.service_date, e.service_id
        FROM wanted w JOIN exceptions e ON e.service_date = w.service_date AND e.exception_type = 1
    ) r
    WHERE NOT EXISTS (
        SELECT 1 FROM exceptions x
        WHERE x.service_date = r.service_date AND x.service_id = r.service_id AND x.exception_type = 2)
),
candidates AS (
    SELECT
        p.target_date, p.deadline_min, l.origin_stop_id AS stop_id, l.route_id, l.trip_id,
        l.departure_min - 1440 * r.shift AS dep,
        l.arrival_min - 1440 * r.shift AS arr
    FROM pairs p
    JOIN running r ON r.target_date = p.target_date
    JOIN scheduled_legs l ON l.service_id = r.service_id AND l.arrival_min - 1440 * r.shift <= p.deadline_min
),
picked AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY target_date, deadline_min, stop_id ORDER BY arr DESC, dep DESC, trip_id) = 1
)
SELECT
    p.target_date, p.deadline_min, p.stop_id, s.stop_name, ro.route_long_name AS Line,
    p.dep AS Departure_Min, p.arr AS Arrival_Min, p.arr - p.dep AS Train_Travel_Min,
    strftime(TIMESTAMP '2000-01-02' + to_minutes(CAST(floor(p.dep) AS BIGINT)), '%H:%M') AS Scheduled_Departure,
    strftime(TIMESTAMP '2000-01-02' + to_minutes(CAST(floor(p.arr) AS BIGINT)), '%H:%M') AS Scheduled_Arrival
FROM picked p
LEFT JOIN stops s ON s.stop_id = p.stop_id
LEFT JOIN routes ro ON ro.route_id = p.route_id
