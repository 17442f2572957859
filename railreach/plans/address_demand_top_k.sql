-- The twenty most requested normalised addresses (requests counted once), ranked from 0.
WITH counts AS (
    SELECT address_key, count(*) AS requests
    FROM request_deadline
    WHERE address_key IS NOT NULL
    GROUP BY address_key
)
SELECT
    CAST(row_number() OVER (ORDER BY requests DESC, address_key) - 1 AS INTEGER) AS rank,
    address_key,
    requests
FROM counts
QUALIFY rank < 20
