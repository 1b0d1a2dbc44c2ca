WITH months AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           count(*) AS month_orders, coalesce(sum(amount), 0) AS spent
    FROM (SELECT DISTINCT * FROM customer_order)
    SEMI JOIN shop_customer USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(amount) AS amount FROM $purchases GROUP BY 1) USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, order_month, month_orders,
       CAST(sum(month_orders) OVER so_far AS BIGINT) AS running_orders,
       CAST(spent AS DECIMAL(38, 2)) AS month_spent,
       CAST(sum(spent) OVER so_far AS DECIMAL(38, 2)) AS running_spent
FROM months
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_month)
