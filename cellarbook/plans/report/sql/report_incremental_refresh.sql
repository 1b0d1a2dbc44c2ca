WITH records AS (
    SELECT order_id, recorded_at FROM customer_order
    UNION ALL
    SELECT order_id, recorded_at FROM order_line
), touched AS (
    SELECT customer_id
    FROM records r
    JOIN customer_order USING (order_id)
    WHERE r.recorded_at > (SELECT max(recorded_at) - INTERVAL 168 HOUR FROM records)
)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM report_customer)
               THEN 'updated' ELSE 'inserted' END AS action
FROM $customer_report
SEMI JOIN touched USING (customer_id)
