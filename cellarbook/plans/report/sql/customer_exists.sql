SELECT DISTINCT request_id, customer_id,
       EXISTS (FROM shop_customer c WHERE c.customer_id = r.customer_id) AS customer_exists
FROM report_request r
