-- Each trip's distinct predicted times at the terminal (stop '1') per snapshot: the arrival, else the
-- departure; the route is the smallest among the updates at that time.
SELECT
    snapshot_id,
    trip_id,
    min(route_id) AS route_id,
    coalesce(predicted_arrival, predicted_departure) AS arrival_epoch
FROM stop_updates_flatten
WHERE stop_id = '1' AND coalesce(predicted_arrival, predicted_departure) IS NOT NULL
GROUP BY snapshot_id, trip_id, coalesce(predicted_arrival, predicted_departure)
