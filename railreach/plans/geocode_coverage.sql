-- Per requested address key: requests, whether a usable geocode exists, geocoder replies for the key and
-- the status of the latest reply (ties to the larger status).
WITH demand AS (
    SELECT address_key, count(*) AS requests
    FROM request_deadline
    WHERE address_key IS NOT NULL
    GROUP BY address_key
),
replies AS (
    SELECT
        nullif(lower(regexp_replace(
            regexp_replace(address, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'),
            '[\t-\r \x{85}\p{Z}]+', ' ', 'g')), '') AS address_key,
        requested_at, status
    FROM geocode_responses
),
attempts AS (
    SELECT address_key, count(*) AS attempts, arg_max(status, (requested_at, status)) AS last_status
    FROM replies
    WHERE address_key IS NOT NULL
    GROUP BY address_key
)
SELECT
    d.address_key,
    d.requests,
    g.address_key IS NOT NULL AS geocoded,
    coalesce(a.attempts, 0) AS attempts,
    a.last_status
FROM demand d
LEFT JOIN geocode_gazetteer g ON d.address_key = g.address_key
LEFT JOIN attempts a ON d.address_key = a.address_key
