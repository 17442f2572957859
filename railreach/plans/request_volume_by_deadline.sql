-- Valid requests per target date and arrive-by hour, with distinct normalised addresses.
SELECT
    target_date,
    CAST(floor(deadline_min / 60) AS INTEGER) AS hour,
    count(*) AS requests,
    count(DISTINCT address_key) AS distinct_addresses
FROM request_deadline
WHERE reason IS NULL
GROUP BY 1, 2
