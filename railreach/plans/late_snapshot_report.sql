-- Snapshots that first landed more than an hour after their feed time, or whose entities arrived more
-- than once, with first and last landing, whole seconds of lag and the most copies of one entity.
WITH per_entity AS (
    SELECT snapshot_id, entity_id, count(*) AS n FROM rt_entities GROUP BY snapshot_id, entity_id
),
deliveries AS (
    SELECT snapshot_id, max(n) AS deliveries FROM per_entity GROUP BY snapshot_id
),
times AS (
    SELECT snapshot_id, min(feed_timestamp) AS feed_timestamp, min(received_at) AS first_received,
           max(received_at) AS last_received
    FROM rt_entities
    GROUP BY snapshot_id
)
SELECT
    t.snapshot_id, t.feed_timestamp, t.first_received, t.last_received,
    CAST(floor((epoch_us(t.first_received) - t.feed_timestamp * 1000000) / 1000000.0) AS BIGINT) AS lag_s,
    d.deliveries
FROM times t
JOIN deliveries d ON t.snapshot_id = d.snapshot_id
WHERE epoch_us(t.first_received) - t.feed_timestamp * 1000000 > CAST(3600 AS BIGINT) * 1000000 OR d.deliveries > 1
