SELECT customer_id, count(DISTINCT order_id) AS total_orders, count(order_id) AS order_rows,
       count(DISTINCT order_id) FILTER (filled IS NULL) AS empty_orders,
       max(order_date) AS latest_order
FROM shop_customer
LEFT JOIN customer_order USING (customer_id)
LEFT JOIN (SELECT DISTINCT order_id, true AS filled FROM order_line) USING (order_id)
GROUP BY customer_id
