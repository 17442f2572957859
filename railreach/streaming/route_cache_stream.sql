-- The stored drive legs and addresses after all replies have come, stacked.
SELECT 'drive' AS kind, printf('%d,%d;%d,%d', origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6) AS place,
       distance_m, duration_s, CAST(NULL AS BIGINT) AS lat_e6, CAST(NULL AS BIGINT) AS lon_e6, requested_at
FROM drive_legs_latest
UNION ALL
SELECT 'geocode', address_key, NULL, NULL, lat_e6, lon_e6, requested_at
FROM geocode_gazetteer
