-- One row per predicted stop update: entities with a trip update, one copy per (snapshot, entity),
-- each update with its position in the list; a time of 0 or a missing event means unset (null).
WITH entities AS (
    SELECT DISTINCT snapshot_id, feed_timestamp, entity_id, trip_update
    FROM rt_entities
    WHERE trip_update IS NOT NULL
)
SELECT
    e.snapshot_id,
    e.feed_timestamp,
    e.entity_id,
    CAST(u.pos - 1 AS INTEGER) AS update_pos,
    e.trip_update.trip.trip_id AS trip_id,
    e.trip_update.trip.route_id AS route_id,
    u.upd.stop_sequence AS stop_sequence,
    u.upd.stop_id AS stop_id,
    nullif(u.upd.arrival."time", 0) AS predicted_arrival,
    nullif(u.upd.departure."time", 0) AS predicted_departure
FROM entities e, UNNEST(e.trip_update.stop_time_update) WITH ORDINALITY AS u(upd, pos)
