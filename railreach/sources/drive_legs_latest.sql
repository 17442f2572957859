-- The current drive leg per origin and destination: latest usable router reply (status below 400,
-- a non-empty routes list whose first route has numeric distance and duration), ties to the smaller distance.
WITH parsed AS (
    SELECT
        origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6, requested_at, status,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM route_responses
),
usable AS (
    SELECT
        origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6, requested_at,
        try_cast(json_extract_string(doc, '$.routes[0].distance') AS DOUBLE) AS distance_m,
        try_cast(json_extract_string(doc, '$.routes[0].duration') AS DOUBLE) AS duration_s
    FROM parsed
    WHERE status < 400
      AND doc IS NOT NULL
      AND json_type(doc, '$.routes') = 'ARRAY'
      AND json_array_length(doc, '$.routes') > 0
      AND json_type(doc, '$.routes[0].distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      AND json_type(doc, '$.routes[0].duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6
            ORDER BY requested_at DESC, distance_m ASC
        ) AS rn
    FROM usable
    WHERE distance_m IS NOT NULL AND duration_s IS NOT NULL
)
SELECT origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6, distance_m, duration_s, requested_at
FROM ranked
WHERE rn = 1
