-- Rejected requests per New York submission day and reason, with that day's number of requests.
WITH days AS (
    SELECT DISTINCT request_id, CAST(timezone('America/New_York', submitted_at) AS DATE) AS submit_date FROM commute_requests
),
totals AS (
    SELECT submit_date, count(*) AS requests FROM days GROUP BY submit_date
)
SELECT d.submit_date, r.reason, count(*) AS rejects, t.requests, count(*) / t.requests AS share
FROM request_rejects r
JOIN days d ON d.request_id = r.request_id
JOIN totals t ON t.submit_date = d.submit_date
GROUP BY d.submit_date, r.reason, t.requests
