-- The current prediction per (trip start date, trip, stop sequence): the timed update with a non-empty
-- trip id from the newest feed, ties to the larger snapshot id.
WITH entities AS (
    SELECT DISTINCT snapshot_id, feed_timestamp, entity_id, trip_update
    FROM rt_entities
    WHERE trip_update IS NOT NULL
),
updates AS (
    SELECT
        e.trip_update.trip.start_date AS start_date,
        e.trip_update.trip.trip_id AS trip_id,
        u.upd.stop_sequence AS stop_sequence,
        u.upd.stop_id AS stop_id,
        e.trip_update.trip.route_id AS route_id,
        nullif(u.upd.arrival."time", 0) AS predicted_arrival,
        nullif(u.upd.departure."time", 0) AS predicted_departure,
        e.feed_timestamp,
        e.snapshot_id
    FROM entities e, UNNEST(e.trip_update.stop_time_update) AS u(upd)
)
SELECT start_date, trip_id, stop_sequence, stop_id, route_id, predicted_arrival, predicted_departure,
       feed_timestamp, snapshot_id
FROM updates
WHERE trip_id IS NOT NULL AND trip_id <> '' AND (predicted_arrival IS NOT NULL OR predicted_departure IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence
                           ORDER BY feed_timestamp DESC, snapshot_id DESC) = 1
