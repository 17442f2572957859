-- Every stop with its main line (null without calls), distinct; complete rows have a name, both
-- coordinates and a line.
SELECT DISTINCT
    s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, m.Line,
    (s.stop_name IS NOT NULL AND s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL AND m.Line IS NOT NULL) AS complete
FROM stops s
LEFT JOIN station_main_line m ON s.stop_id = m.stop_id
