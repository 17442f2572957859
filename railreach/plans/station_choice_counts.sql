-- How many valid requests each (Station, Line) serves best, with distinct addresses and mean total minutes.
SELECT
    b.Station, b.Line,
    count(*) AS requests,
    count(DISTINCT d.address_key) AS distinct_addresses,
    avg(b.Total_Travel_Min) AS mean_total_min
FROM best_option b
JOIN request_deadline d ON b.request_id = d.request_id
GROUP BY b.Station, b.Line
