-- Each stop's main line: the route most of its counted calls belong to (every stop_times row counts),
-- ties to the smallest route id, compared as numbers when all route ids in trips are digits.
WITH id_kind AS (
    SELECT coalesce(bool_and(regexp_full_match(route_id, '[0-9]+')), true) AS numeric_ids
    FROM trips
    WHERE route_id IS NOT NULL
),
calls AS (
    SELECT st.stop_id, t.route_id, count(*) AS calls
    FROM stop_times st
    JOIN trips t ON st.trip_id = t.trip_id
    WHERE t.route_id IS NOT NULL
    GROUP BY st.stop_id, t.route_id
),
ranked AS (
    SELECT
        c.*,
        row_number() OVER (
            PARTITION BY c.stop_id
            ORDER BY c.calls DESC,
                     CASE WHEN (SELECT numeric_ids FROM id_kind) THEN try_cast(c.route_id AS DECIMAL(38, 0)) END,
                     c.route_id
        ) AS rn
    FROM calls c
)
SELECT r.stop_id, r.route_id, r.calls, ro.route_long_name AS Line
FROM ranked r
LEFT JOIN routes ro ON r.route_id = ro.route_id
WHERE r.rn = 1
