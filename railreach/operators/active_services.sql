-- Services running on each date from 2026-03-01 to 2026-06-30: the
-- weekday flag within the pattern's dates, or an adding exception; a removing exception wins either way.
-- added is true when only an exception makes the service run.
WITH span AS (
    SELECT CAST(d AS DATE) AS service_date
    FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(d)
),
weekly AS (
    SELECT d.service_date, c.service_id
    FROM span d
    JOIN service_calendar c
      ON d.service_date BETWEEN CAST(strptime(c.start_date, '%Y%m%d') AS DATE) AND CAST(strptime(c.end_date, '%Y%m%d') AS DATE)
     AND CASE isodow(d.service_date)
             WHEN 1 THEN c.monday WHEN 2 THEN c.tuesday WHEN 3 THEN c.wednesday WHEN 4 THEN c.thursday
             WHEN 5 THEN c.friday WHEN 6 THEN c.saturday ELSE c.sunday END = 1
),
exceptions AS (
    SELECT DISTINCT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS service_date, exception_type
    FROM calendar_dates
),
added AS (
    SELECT e.service_date, e.service_id FROM exceptions e JOIN span d USING (service_date) WHERE exception_type = 1
),
removed AS (
    SELECT service_date, service_id FROM exceptions WHERE exception_type = 2
),
running AS (
    SELECT service_date, service_id, bool_and(is_added) AS added
    FROM (SELECT service_date, service_id, false AS is_added FROM weekly
          UNION ALL
          SELECT service_date, service_id, true AS is_added FROM added) u
    GROUP BY service_date, service_id
)
SELECT r.service_date, r.service_id, r.added
FROM running r
WHERE NOT EXISTS (
    SELECT 1 FROM removed x WHERE x.service_date = r.service_date AND x.service_id = r.service_id)
