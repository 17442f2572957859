-- Snapshots that cannot give live minutes: 'empty' without any timed update, 'no_terminal' when no timed
-- update is at the terminal (stop '1').
WITH snapshots AS (
    SELECT DISTINCT snapshot_id FROM rt_entities
),
timed AS (
    SELECT snapshot_id, bool_or(stop_id = '1') AS has_terminal
    FROM stop_updates_flatten
    WHERE predicted_arrival IS NOT NULL OR predicted_departure IS NOT NULL
    GROUP BY snapshot_id
)
SELECT s.snapshot_id, CASE WHEN t.snapshot_id IS NULL THEN 'empty' ELSE 'no_terminal' END AS reason
FROM snapshots s
LEFT JOIN timed t ON t.snapshot_id = s.snapshot_id
WHERE t.snapshot_id IS NULL OR NOT coalesce(t.has_terminal, false)
