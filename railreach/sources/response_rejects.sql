-- Every unusable geocoder or router reply row with its first failing reason: http_error, bad_json,
-- no_result (empty candidate or route list), bad_value (missing or non-numeric figures).
WITH geo AS (
    SELECT address, requested_at, status, CASE WHEN json_valid(body) AND body <> 'null' THEN body END AS doc
    FROM geocode_responses
),
geo_checked AS (
    SELECT
        'geocode' AS source, address AS reply_key, requested_at, status,
        CASE WHEN status <> 200 THEN 'http_error'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN json_type(doc) <> 'ARRAY' OR json_array_length(doc) = 0 THEN 'no_result'
             WHEN try_cast(json_extract_string(doc, '$[0].lat') AS DOUBLE) IS NULL
               OR try_cast(json_extract_string(doc, '$[0].lon') AS DOUBLE) IS NULL
               OR isnan(try_cast(json_extract_string(doc, '$[0].lat') AS DOUBLE))
               OR isnan(try_cast(json_extract_string(doc, '$[0].lon') AS DOUBLE)) THEN 'bad_value'
        END AS reason
    FROM geo
),
route AS (
    SELECT origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6, requested_at, status,
           CASE WHEN json_valid(body) AND body <> 'null' THEN body END AS doc
    FROM route_responses
),
route_checked AS (
    SELECT
        'route' AS source,
        printf('%d,%d;%d,%d', origin_lat_e6, origin_lon_e6, dest_lat_e6, dest_lon_e6) AS reply_key,
        requested_at, status,
        CASE WHEN status >= 400 THEN 'http_error'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN coalesce(json_type(doc, '$.routes'), '') <> 'ARRAY' OR json_array_length(doc, '$.routes') = 0
                 THEN 'no_result'
             WHEN try_cast(json_extract_string(doc, '$.routes[0].distance') AS DOUBLE) IS NULL
               OR try_cast(json_extract_string(doc, '$.routes[0].duration') AS DOUBLE) IS NULL THEN 'bad_value'
        END AS reason
    FROM route
)
SELECT source, reply_key, requested_at, status, reason FROM geo_checked WHERE reason IS NOT NULL
UNION ALL
SELECT source, reply_key, requested_at, status, reason FROM route_checked WHERE reason IS NOT NULL
