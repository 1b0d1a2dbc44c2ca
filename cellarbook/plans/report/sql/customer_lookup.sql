SELECT r.customer_id, requests, c.customer_id IS NOT NULL AS customer_exists, customer_name,
       EXISTS (FROM customer_order o WHERE o.customer_id = r.customer_id) AS has_orders
FROM (SELECT customer_id, count(DISTINCT request_id) AS requests FROM report_request GROUP BY 1) r
LEFT JOIN shop_customer c ON c.customer_id = r.customer_id
