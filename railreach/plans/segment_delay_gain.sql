-- Seconds of delay gained between neighbouring timetable calls, from each call's newest update made after the train came.
WITH timed AS (
    SELECT *, coalesce(nullif(arrival_time, 0), nullif(departure_time, 0)) AS t FROM (SELECT DISTINCT * FROM rt_updates)
    WHERE trip_id <> '' AND coalesce(nullif(arrival_time, 0), nullif(departure_time, 0)) IS NOT NULL
),
newest AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence ORDER BY feed_timestamp DESC, update_id DESC) = 1
),
delays AS (
    SELECT n.start_date, n.trip_id, n.stop_sequence,
           n.t - (CAST(epoch(timezone('America/New_York', CAST(strptime(n.start_date, '%Y%m%d') AS TIMESTAMP) + INTERVAL 12 HOUR)) AS BIGINT)
                  - 43200 + CAST(round(60 * CASE WHEN n.arrival_time <> 0 THEN c.arrival_min ELSE c.departure_min END) AS BIGINT)) AS delay
    FROM newest n JOIN timetable_calls_clean c ON c.trip_id = n.trip_id AND c.stop_sequence = n.stop_sequence
    WHERE n.feed_timestamp >= n.t
),
segments AS (
    SELECT a.trip_id, a.route_id, a.stop_sequence AS seq, a.stop_id AS from_stop_id, b.stop_sequence AS next_seq, b.stop_id AS to_stop_id
    FROM timetable_calls_clean a JOIN timetable_calls_clean b ON b.trip_id = a.trip_id AND b.stop_sequence > a.stop_sequence
    QUALIFY row_number() OVER (PARTITION BY a.trip_id, a.stop_sequence ORDER BY b.stop_sequence) = 1
),
gains AS (
    SELECT s.route_id, s.from_stop_id, s.to_stop_id, e.delay - d.delay AS gain
    FROM segments s
    JOIN delays d ON d.trip_id = s.trip_id AND d.stop_sequence = s.seq
    JOIN delays e ON e.trip_id = s.trip_id AND e.stop_sequence = s.next_seq AND e.start_date = d.start_date
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY route_id, from_stop_id, to_stop_id ORDER BY gain) AS place,
           count(*) OVER (PARTITION BY route_id, from_stop_id, to_stop_id) AS n
    FROM gains
)
SELECT p.route_id, p.from_stop_id, p.to_stop_id, r.route_long_name AS Line, count(*) AS runs, avg(gain) AS mean_gain_s,
       min(CASE WHEN place = (n + 1) // 2 THEN gain END) AS median_gain_s, max(gain) AS max_gain_s
FROM placed p LEFT JOIN routes r ON r.route_id = p.route_id
GROUP BY p.route_id, p.from_stop_id, p.to_stop_id, r.route_long_name
