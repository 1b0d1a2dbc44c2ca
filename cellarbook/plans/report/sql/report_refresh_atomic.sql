WITH calls AS (
    SELECT DISTINCT request_id, batch_id, r.customer_id, f.customer_id IS NULL AS fails
    FROM report_request r
    LEFT JOIN $customer_report f ON f.customer_id = r.customer_id
), batches AS (
    SELECT batch_id, count(*) AS requests, NOT bool_or(fails) AS committed,
           min(request_id) FILTER (fails) AS failed_request_id
    FROM calls
    GROUP BY batch_id
), written AS (
    SELECT DISTINCT batch_id, customer_id,
           batch_id = min(batch_id) OVER (PARTITION BY customer_id)
               AND customer_id NOT IN (SELECT customer_id FROM report_customer) AS is_new
    FROM calls
    JOIN batches USING (batch_id)
    WHERE committed
)
SELECT batch_id, requests, committed, failed_request_id,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
FROM batches
LEFT JOIN written USING (batch_id)
GROUP BY ALL
