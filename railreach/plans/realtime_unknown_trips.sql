-- Realtime trips the timetable does not know, per snapshot, with their update count and smallest route.
SELECT u.snapshot_id, u.trip_id, min(u.route_id) AS route_id, count(*) AS updates
FROM stop_updates_flatten u
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = u.trip_id)
GROUP BY u.snapshot_id, u.trip_id
