-- Each distinct request with its normalised address, parsed arrive-by date and minute, and the
-- reason it is rejected ('bad_date' before 'bad_time'), or null when both parse.
WITH one AS (
    SELECT DISTINCT request_id, address, target_date, target_time FROM commute_requests
),
trimmed AS (
    SELECT
        request_id,
        nullif(lower(regexp_replace(
            regexp_replace(address, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'),
            '[\t-\r \x{85}\p{Z}]+', ' ', 'g')), '') AS address_key,
        regexp_replace(target_date, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS d,
        regexp_replace(target_time, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS t
    FROM one
),
parsed AS (
    SELECT
        request_id,
        address_key,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS target_date,
        CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-9]{1,2}')
                  AND CAST(split_part(t, ':', 1) AS INTEGER) <= 23
                  AND CAST(split_part(t, ':', 2) AS INTEGER) <= 59
             THEN CAST(CAST(split_part(t, ':', 1) AS INTEGER) * 60 + CAST(split_part(t, ':', 2) AS INTEGER) AS INTEGER)
        END AS deadline_min
    FROM trimmed
)
SELECT
    request_id,
    address_key,
    target_date,
    deadline_min,
    CASE WHEN target_date IS NULL THEN 'bad_date' WHEN deadline_min IS NULL THEN 'bad_time' END AS reason
FROM parsed
