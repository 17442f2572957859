-- Per snapshot, origin stop and route: least origin time, least later terminal time and least minutes
-- between an update and a strictly later terminal time of the same snapshot and trip (all pairs),
-- ranked from 0 by minutes, then stop, then route.
WITH timed AS (
    SELECT snapshot_id, trip_id, route_id, stop_id, coalesce(predicted_arrival, predicted_departure) AS t
    FROM stop_updates_flatten
    WHERE coalesce(predicted_arrival, predicted_departure) IS NOT NULL
),
terminal AS (
    SELECT snapshot_id, trip_id, t FROM timed WHERE stop_id = '1'
),
summary AS (
    SELECT
        o.snapshot_id,
        o.stop_id AS Origin_Stop_ID,
        o.route_id AS Line,
        min(o.t) AS origin_epoch,
        min(d.t) AS terminal_epoch,
        min((d.t - o.t) / 60.0) AS Live_Travel_Min
    FROM timed o
    JOIN terminal d ON d.snapshot_id = o.snapshot_id AND d.trip_id = o.trip_id AND d.t > o.t
    GROUP BY o.snapshot_id, o.stop_id, o.route_id
)
SELECT
    snapshot_id,
    CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY Live_Travel_Min, Origin_Stop_ID, Line) - 1 AS INTEGER)
        AS rank,
    Origin_Stop_ID,
    Line,
    to_timestamp(origin_epoch) AS Departure_Time,
    to_timestamp(terminal_epoch) AS Arrival_GCT,
    CAST(Live_Travel_Min AS DOUBLE) AS Live_Travel_Min
FROM summary
