-- The current coordinates per normalised address: latest usable geocoder reply (status 200, a JSON
-- array whose first candidate has numeric lat and lon), ties to the larger lat, then the larger lon.
WITH parsed AS (
    SELECT
        nullif(lower(regexp_replace(
            regexp_replace(address, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'),
            '[\t-\r \x{85}\p{Z}]+', ' ', 'g')), '') AS address_key,
        requested_at,
        status,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM geocode_responses
),
first_candidate AS (
    SELECT
        address_key,
        requested_at,
        json_extract_string(doc, '$[0].lat') AS lat_text,
        json_extract_string(doc, '$[0].lon') AS lon_text
    FROM parsed
    WHERE status = 200
      AND doc IS NOT NULL
      AND json_type(doc) = 'ARRAY'
      AND json_array_length(doc) > 0
      AND address_key IS NOT NULL
),
usable AS (
    SELECT
        address_key,
        requested_at,
        try_cast(lat_text AS DOUBLE) AS lat,
        try_cast(lon_text AS DOUBLE) AS lon,
        CAST(round(try_cast(lat_text AS DECIMAL(38, 18)), 6) * 1000000 AS BIGINT) AS lat_e6,
        CAST(round(try_cast(lon_text AS DECIMAL(38, 18)), 6) * 1000000 AS BIGINT) AS lon_e6
    FROM first_candidate
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY address_key ORDER BY requested_at DESC, lat DESC, lon DESC) AS rn
    FROM usable
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
)
SELECT address_key, lat, lon, lat_e6, lon_e6, requested_at
FROM ranked
WHERE rn = 1
