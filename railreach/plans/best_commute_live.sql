-- Stations ranked by drive plus live ride for each valid request, from the snapshot whose feed time is nearest to the
-- request: every snapshot with live rows is compared with every request.
WITH origins AS (
    SELECT DISTINCT d.request_id, epoch_us(q.submitted_at) AS at_us, g.lat_e6 AS o_lat, g.lon_e6 AS o_lon
    FROM request_deadline d
    JOIN commute_requests q ON q.request_id = d.request_id
    JOIN geocode_gazetteer g ON d.address_key = g.address_key
    WHERE d.reason IS NULL
),
snapshots AS (
    SELECT snapshot_id, min(feed_timestamp) AS feed_time FROM rt_entities
    WHERE snapshot_id IN (SELECT snapshot_id FROM live_travel_times)
    GROUP BY snapshot_id
),
nearest AS (
    SELECT o.*, s.snapshot_id
    FROM origins o CROSS JOIN snapshots s
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(at_us - feed_time * 1000000), feed_time, s.snapshot_id) = 1
),
scaled AS (
    SELECT
        n.request_id, n.snapshot_id, v.Origin_Stop_ID, s.stop_name AS Station, v.Line, v.Live_Travel_Min,
        CAST(printf('%.28f', l.duration_s / 60.0) AS DECIMAL(38, 28)) * 10 AS drive10,
        CAST(printf('%.28f', l.distance_m / 1000.0) AS DECIMAL(38, 28)) * 10 AS km10,
        CAST(printf('%.28f', l.duration_s / 60.0 + v.Live_Travel_Min) AS DECIMAL(38, 28)) * 10 AS total10
    FROM nearest n
    JOIN live_travel_times v ON v.snapshot_id = n.snapshot_id
    JOIN stops s ON s.stop_id = v.Origin_Stop_ID AND s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL
    JOIN drive_legs_latest l
      ON l.origin_lat_e6 = n.o_lat AND l.origin_lon_e6 = n.o_lon
     AND l.dest_lat_e6 = CAST(round(s.stop_lat * 1000000) AS BIGINT) AND l.dest_lon_e6 = CAST(round(s.stop_lon * 1000000) AS BIGINT)
),
rounded AS (
    SELECT
        request_id, snapshot_id, Origin_Stop_ID, Station, Line, Live_Travel_Min,
        CAST(CASE WHEN drive10 - floor(drive10) = 0.5 THEN (floor(drive10) + floor(drive10) % 2) / 10.0
                  ELSE round(drive10, 0) / 10.0 END AS DOUBLE) AS Drive_Min,
        CAST(CASE WHEN km10 - floor(km10) = 0.5 THEN (floor(km10) + floor(km10) % 2) / 10.0
                  ELSE round(km10, 0) / 10.0 END AS DOUBLE) AS Drive_Km,
        CAST(CASE WHEN total10 - floor(total10) = 0.5 THEN (floor(total10) + floor(total10) % 2) / 10.0
                  ELSE round(total10, 0) / 10.0 END AS DOUBLE) AS Total_Travel_Min
    FROM scaled
)
SELECT
    request_id,
    CAST(row_number() OVER (
        PARTITION BY request_id ORDER BY Total_Travel_Min, Station NULLS LAST, Origin_Stop_ID, Line NULLS LAST) - 1 AS INTEGER) AS rank,
    snapshot_id, Origin_Stop_ID, Station, Line, Drive_Min, Drive_Km, Live_Travel_Min, Total_Travel_Min
FROM rounded
