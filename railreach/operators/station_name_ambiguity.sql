-- Train-times names whose regular-expression match and literal exact-first match land on different stops
-- (a null stop counts as a value), with the number of stops whose name contains the train name literally.
WITH candidates AS (
    SELECT n.name, count(s.stop_name) AS candidates
    FROM (SELECT DISTINCT stop_name AS name FROM train_times WHERE stop_name IS NOT NULL) n
    LEFT JOIN stops s ON contains(lower(s.stop_name), lower(n.name))
    GROUP BY n.name
)
SELECT r.stop_name, r.stop_id AS regex_stop_id, e.stop_id AS exact_stop_id, c.candidates
FROM station_name_match r
JOIN station_name_match_exact_first e ON r.stop_name = e.stop_name
LEFT JOIN candidates c ON c.name = r.stop_name
WHERE r.stop_id IS DISTINCT FROM e.stop_id
