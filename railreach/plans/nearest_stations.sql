-- Per request with a geocoded address, every searchable station (a stop with a name, both coordinates
-- and a main line) that has a drive leg from the origin, ranked from 0 by miles, Station, Line, minutes.
-- Miles and minutes round half to even on the exact double (0.15 -> 0.1), done here on the exact decimal digits of the double.
WITH origins AS (
    SELECT d.request_id, g.lat_e6 AS o_lat, g.lon_e6 AS o_lon
    FROM request_deadline d
    JOIN geocode_gazetteer g ON d.address_key = g.address_key
),
stations AS (
    SELECT DISTINCT
        s.stop_id,
        s.stop_name AS Station,
        m.Line,
        CAST(round(s.stop_lat * 1000000) AS BIGINT) AS d_lat,
        CAST(round(s.stop_lon * 1000000) AS BIGINT) AS d_lon
    FROM stops s
    JOIN station_main_line m ON s.stop_id = m.stop_id
    WHERE s.stop_name IS NOT NULL AND s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL AND m.Line IS NOT NULL
),
scaled AS (
    SELECT
        o.request_id,
        st.Station,
        st.Line,
        CAST(printf('%.28f', l.distance_m / 1609.34) AS DECIMAL(38, 28)) * 100 AS mi100,
        CAST(printf('%.28f', l.duration_s / 60.0) AS DECIMAL(38, 28)) * 10 AS min10
    FROM origins o
    JOIN drive_legs_latest l ON l.origin_lat_e6 = o.o_lat AND l.origin_lon_e6 = o.o_lon
    JOIN stations st ON l.dest_lat_e6 = st.d_lat AND l.dest_lon_e6 = st.d_lon
),
rounded AS (
    SELECT
        request_id,
        Station,
        Line,
        CASE WHEN mi100 - floor(mi100) = 0.5 THEN (floor(mi100) + floor(mi100) % 2) / 100.0
             ELSE round(mi100, 0) / 100.0 END AS Distance_mi,
        CASE WHEN min10 - floor(min10) = 0.5 THEN (floor(min10) + floor(min10) % 2) / 10.0
             ELSE round(min10, 0) / 10.0 END AS Duration_min
    FROM scaled
)
SELECT
    request_id,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY Distance_mi, Station, Line, Duration_min) - 1 AS INTEGER)
        AS rank,
    Station,
    Line,
    CAST(Distance_mi AS DOUBLE) AS Distance_mi,
    CAST(Duration_min AS DOUBLE) AS Duration_min
FROM rounded
