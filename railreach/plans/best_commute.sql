-- Per valid request (address geocoded, date and time parsed), every located train row with a drive leg
-- from the origin, ranked from 0 by total minutes (drive + train, nulls last), then Station, Line,
-- drive minutes and train minutes. A train name is located at the first stop in file order whose name
-- contains it as a case-insensitive regular expression; rows whose stop lacks coordinates drop.
WITH trains AS (
    SELECT DISTINCT
        stop_name, Line, CAST(Departure_Min AS DOUBLE) AS Departure_Min, CAST(Arrival_Min AS DOUBLE) AS Arrival_Min,
        CAST(Train_Travel_Min AS DOUBLE) AS Train_Travel_Min, Scheduled_Departure, Scheduled_Arrival
    FROM train_times
),
names AS (
    SELECT DISTINCT stop_name AS name FROM trains WHERE stop_name IS NOT NULL
),
hits AS (
    SELECT
        n.name, s.stop_lat, s.stop_lon,
        row_number() OVER (PARTITION BY n.name ORDER BY s.stop_pos) AS rn
    FROM names n
    JOIN stops s ON s.stop_name IS NOT NULL AND regexp_matches(s.stop_name, n.name, 'i')
),
located AS (
    SELECT
        t.stop_name AS Station, t.Line, t.Train_Travel_Min, t.Scheduled_Departure, t.Scheduled_Arrival,
        CAST(round(h.stop_lat * 1000000) AS BIGINT) AS d_lat,
        CAST(round(h.stop_lon * 1000000) AS BIGINT) AS d_lon
    FROM trains t
    JOIN hits h ON h.name = t.stop_name AND h.rn = 1
    WHERE h.stop_lat IS NOT NULL AND h.stop_lon IS NOT NULL
),
origins AS (
    SELECT d.request_id, g.lat_e6 AS o_lat, g.lon_e6 AS o_lon
    FROM request_deadline d
    JOIN geocode_gazetteer g ON d.address_key = g.address_key
    WHERE d.reason IS NULL
),
scaled AS (
    SELECT
        o.request_id, tr.Station, tr.Line, tr.Train_Travel_Min, tr.Scheduled_Departure, tr.Scheduled_Arrival,
        CAST(printf('%.28f', l.duration_s / 60.0) AS DECIMAL(38, 28)) * 10 AS drive10,
        CAST(printf('%.28f', l.distance_m / 1000.0) AS DECIMAL(38, 28)) * 10 AS km10,
        CAST(printf('%.28f', l.duration_s / 60.0 + tr.Train_Travel_Min) AS DECIMAL(38, 28)) * 10 AS total10
    FROM origins o
    JOIN drive_legs_latest l ON l.origin_lat_e6 = o.o_lat AND l.origin_lon_e6 = o.o_lon
    JOIN located tr ON l.dest_lat_e6 = tr.d_lat AND l.dest_lon_e6 = tr.d_lon
),
rounded AS (
    SELECT
        request_id, Station, Line, Train_Travel_Min, Scheduled_Departure, Scheduled_Arrival,
        CAST(CASE WHEN drive10 - floor(drive10) = 0.5 THEN (floor(drive10) + floor(drive10) % 2) / 10.0
                  ELSE round(drive10, 0) / 10.0 END AS DOUBLE) AS Drive_Min,
        CAST(CASE WHEN km10 - floor(km10) = 0.5 THEN (floor(km10) + floor(km10) % 2) / 10.0
                  ELSE round(km10, 0) / 10.0 END AS DOUBLE) AS Drive_Km,
        CAST(CASE WHEN total10 - floor(total10) = 0.5 THEN (floor(total10) + floor(total10) % 2) / 10.0
                  ELSE round(total10, 0) / 10.0 END AS DOUBLE) AS Total_Travel_Min
    FROM scaled
)
SELECT
    request_id,
    CAST(row_number() OVER (
        PARTITION BY request_id
        ORDER BY Total_Travel_Min NULLS LAST, Station, Line, Drive_Min, Train_Travel_Min NULLS LAST,
                 Scheduled_Departure NULLS LAST, Scheduled_Arrival NULLS LAST, Drive_Km
    ) - 1 AS INTEGER) AS rank,
    Station, Line, Drive_Min, Drive_Km, Train_Travel_Min, Scheduled_Departure, Scheduled_Arrival, Total_Travel_Min
FROM rounded
