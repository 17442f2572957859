-- Each distinct train-times name located literally, ignoring case: the first stop (file order) with an
-- equal name, else the first whose name contains it; no match keeps null stop and coordinates.
WITH names AS (
    SELECT DISTINCT stop_name AS name FROM train_times WHERE stop_name IS NOT NULL
),
hits AS (
    SELECT
        n.name, s.stop_id, s.stop_name AS matched_name, s.stop_lat, s.stop_lon,
        row_number() OVER (
            PARTITION BY n.name
            ORDER BY CASE WHEN lower(s.stop_name) = lower(n.name) THEN 0 ELSE 1 END, s.stop_pos
        ) AS rn
    FROM names n
    LEFT JOIN stops s ON s.stop_name IS NOT NULL AND contains(lower(s.stop_name), lower(n.name))
)
SELECT name AS stop_name, stop_id, matched_name, stop_lat, stop_lon
FROM hits
WHERE rn = 1
