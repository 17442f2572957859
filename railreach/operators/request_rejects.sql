-- Requests that cannot be answered, with the first failing reason: no address, bad date, bad time,
-- or an address without a usable geocode.
SELECT
    d.request_id,
    CASE WHEN d.address_key IS NULL THEN 'no_address'
         WHEN d.reason IS NOT NULL THEN d.reason
         WHEN g.address_key IS NULL THEN 'no_geocode' END AS reason
FROM request_deadline d
LEFT JOIN geocode_gazetteer g ON d.address_key = g.address_key
WHERE d.address_key IS NULL OR d.reason IS NOT NULL OR g.address_key IS NULL
