WITH calls AS (
    SELECT *, requested_at > INTERVAL 10 MINUTE
              + lag(requested_at) OVER (PARTITION BY customer_id ORDER BY requested_at) AS opens
    FROM (SELECT DISTINCT * FROM report_request WHERE customer_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY requested_at) AS burst
    FROM calls
)
SELECT customer_id, min(requested_at) AS burst_start, max(requested_at) AS burst_end,
       count(*) AS requests
FROM numbered
GROUP BY customer_id, burst
