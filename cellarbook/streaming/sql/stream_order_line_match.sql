WITH matches AS (
    SELECT order_id, l.recorded_at
    FROM customer_order o
    JOIN order_line l USING (order_id)
    WHERE l.recorded_at BETWEEN o.recorded_at - INTERVAL 1 HOUR AND o.recorded_at + INTERVAL 24 HOUR
)
SELECT 'order_without_line' AS problem, order_id, count(*) AS row_count,
       min(recorded_at) AS first_recorded_at
FROM customer_order ANTI JOIN matches USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'line_without_order', order_id, count(*), min(recorded_at)
FROM order_line ANTI JOIN matches USING (order_id, recorded_at)
GROUP BY order_id
