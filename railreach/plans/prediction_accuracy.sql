-- How far arrival predictions missed, per line and minutes ahead in steps of ten. A call has arrived once its newest
-- update was made at or after the time it states.
WITH updates AS (
    SELECT DISTINCT * FROM rt_updates WHERE trip_id <> '' AND arrival_time <> 0
),
arrived AS (
    SELECT start_date, trip_id, stop_sequence, arrival_time AS actual FROM (
        SELECT * FROM updates
        QUALIFY row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence ORDER BY feed_timestamp DESC, update_id DESC) = 1)
    WHERE feed_timestamp >= arrival_time
),
errors AS (
    SELECT u.route_id, a.actual - u.feed_timestamp AS ahead_s, u.arrival_time - a.actual AS error
    FROM updates u JOIN arrived a USING (start_date, trip_id, stop_sequence)
    WHERE u.feed_timestamp < a.actual
)
SELECT route_id AS Line, CAST(ahead_s // 600 * 10 AS INTEGER) AS lead_from_min, count(*) AS predictions,
       avg(error) AS mean_error_s, avg(abs(error)) AS mean_abs_error_s, max(abs(error)) AS max_abs_error_s
FROM errors
GROUP BY 1, 2
