-- Run checks per snapshot: distinct entities, those with a trip update, stop updates, timed updates,
-- timed updates at the terminal (stop '1'), and whole seconds from the feed time to the first landing.
WITH snap AS (
    SELECT
        snapshot_id,
        min(feed_timestamp) AS feed_timestamp,
        count(DISTINCT entity_id) AS entities,
        count(DISTINCT CASE WHEN trip_update IS NOT NULL THEN entity_id END) AS trip_updates,
        min(received_at) AS first_received
    FROM rt_entities
    GROUP BY snapshot_id
),
upd AS (
    SELECT
        snapshot_id,
        count(*) AS stop_updates,
        count(*) FILTER (WHERE predicted_arrival IS NOT NULL OR predicted_departure IS NOT NULL) AS timed_updates,
        count(*) FILTER (WHERE (predicted_arrival IS NOT NULL OR predicted_departure IS NOT NULL) AND stop_id = '1')
            AS terminal_arrivals
    FROM stop_updates_flatten
    GROUP BY snapshot_id
)
SELECT
    s.snapshot_id,
    s.feed_timestamp,
    s.entities,
    s.trip_updates,
    coalesce(u.stop_updates, 0) AS stop_updates,
    coalesce(u.timed_updates, 0) AS timed_updates,
    coalesce(u.terminal_arrivals, 0) AS terminal_arrivals,
    CAST(floor((epoch_us(s.first_received) - s.feed_timestamp * 1000000) / 1000000.0) AS BIGINT) AS lag_s
FROM snap s
LEFT JOIN upd u ON s.snapshot_id = u.snapshot_id
