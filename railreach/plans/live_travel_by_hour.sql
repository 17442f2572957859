-- Live minutes to the terminal per stop, line and New York clock hour of the departure, over all snapshots.
WITH numbered AS (
    SELECT Origin_Stop_ID, Line, CAST(hour(timezone('America/New_York', Departure_Time)) AS INTEGER) AS hour, Live_Travel_Min AS v
    FROM live_travel_times
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY Origin_Stop_ID, Line, hour ORDER BY v) AS place,
           count(*) OVER (PARTITION BY Origin_Stop_ID, Line, hour) AS n
    FROM numbered
)
SELECT Origin_Stop_ID, Line, hour, count(*) AS snapshots, min(v) AS min_min,
       min(CASE WHEN place = (n + 1) // 2 THEN v END) AS median_min, avg(v) AS mean_min, max(v) AS max_min
FROM placed
GROUP BY Origin_Stop_ID, Line, hour
