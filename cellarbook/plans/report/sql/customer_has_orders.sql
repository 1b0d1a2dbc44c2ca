SELECT customer_id, EXISTS (FROM customer_order o WHERE o.customer_id = c.customer_id) AS has_orders
FROM shop_customer c
