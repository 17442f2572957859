-- Each distinct train-times name located at the first stop (file order) whose name contains it as a
-- case-insensitive regular expression; no match keeps null stop and coordinates.
WITH names AS (
    SELECT DISTINCT stop_name AS name FROM train_times WHERE stop_name IS NOT NULL
),
hits AS (
    SELECT
        n.name, s.stop_id, s.stop_name AS matched_name, s.stop_lat, s.stop_lon,
        row_number() OVER (PARTITION BY n.name ORDER BY s.stop_pos) AS rn
    FROM names n
    LEFT JOIN stops s ON s.stop_name IS NOT NULL AND regexp_matches(s.stop_name, n.name, 'i')
)
SELECT name AS stop_name, stop_id, matched_name, stop_lat, stop_lon
FROM hits
WHERE rn = 1
