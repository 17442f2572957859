-- Counts of the timetable's referential and value faults, one row per check, zero when clean.
SELECT 'call_unknown_trip' AS "check", count(*) AS rows
FROM stop_times st WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = st.trip_id)
UNION ALL
SELECT 'call_unknown_stop', count(*)
FROM stop_times st WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = st.stop_id)
UNION ALL
SELECT 'call_untimed', count(*) FROM stop_times WHERE arrival_time IS NULL OR departure_time IS NULL
UNION ALL
SELECT 'call_repeated', (SELECT count(*) FROM stop_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times))
UNION ALL
SELECT 'trip_null_route', count(*) FROM trips WHERE route_id IS NULL
UNION ALL
SELECT 'trip_unknown_route', count(*)
FROM trips t WHERE t.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = t.route_id)
UNION ALL
SELECT 'trip_unknown_service', count(*)
FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM service_calendar c WHERE c.service_id = t.service_id)
  AND NOT EXISTS (SELECT 1 FROM calendar_dates d WHERE d.service_id = t.service_id)
UNION ALL
SELECT 'stop_no_coordinates', count(*) FROM stops WHERE stop_lat IS NULL OR stop_lon IS NULL
UNION ALL
SELECT 'exception_repeated',
       (SELECT count(*) FROM calendar_dates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_dates))
UNION ALL
SELECT 'exception_outside_calendar', count(*)
FROM calendar_dates d
JOIN service_calendar c ON c.service_id = d.service_id
WHERE CAST(strptime(d.date, '%Y%m%d') AS DATE)
      NOT BETWEEN CAST(strptime(c.start_date, '%Y%m%d') AS DATE) AND CAST(strptime(c.end_date, '%Y%m%d') AS DATE)
