-- Live rows as written per snapshot: New York local times with the offset in force, and the snapshot's
-- feed time in local time to the minute as its label.
WITH feed AS (
    SELECT snapshot_id, min(feed_timestamp) AS feed_timestamp FROM rt_entities GROUP BY snapshot_id
),
rows AS (
    SELECT
        v.snapshot_id, f.feed_timestamp, v.rank, v.Origin_Stop_ID, v.Line, v.Live_Travel_Min,
        CAST(epoch(v.Departure_Time) AS BIGINT) AS dep_epoch,
        CAST(epoch(v.Arrival_GCT) AS BIGINT) AS arr_epoch
    FROM live_travel_times v
    JOIN feed f ON f.snapshot_id = v.snapshot_id
),
local AS (
    SELECT
        *,
        timezone('America/New_York', to_timestamp(dep_epoch)) AS dep_wall,
        timezone('America/New_York', to_timestamp(arr_epoch)) AS arr_wall,
        timezone('America/New_York', to_timestamp(feed_timestamp)) AS feed_wall
    FROM rows
),
offsets AS (
    SELECT
        *,
        CAST((epoch(CAST(dep_wall AS TIMESTAMP)) - dep_epoch) / 60 AS BIGINT) AS dep_off,
        CAST((epoch(CAST(arr_wall AS TIMESTAMP)) - arr_epoch) / 60 AS BIGINT) AS arr_off
    FROM local
)
SELECT
    snapshot_id,
    strftime(feed_wall, '%Y-%m-%d_%H-%M') AS label,
    rank, Origin_Stop_ID, Line,
    strftime(dep_wall, '%Y-%m-%d %H:%M:%S') || CASE WHEN dep_off < 0 THEN '-' ELSE '+' END
        || printf('%02d:%02d', abs(dep_off) // 60, abs(dep_off) % 60) AS Departure_Time,
    strftime(arr_wall, '%Y-%m-%d %H:%M:%S') || CASE WHEN arr_off < 0 THEN '-' ELSE '+' END
        || printf('%02d:%02d', abs(arr_off) // 60, abs(arr_off) % 60) AS Arrival_GCT,
    Live_Travel_Min
FROM offsets
