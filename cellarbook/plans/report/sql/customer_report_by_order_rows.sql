SELECT r.* REPLACE (
    substring(customer_name, 1, 100) AS customer_name, CAST(order_rows AS INTEGER) AS total_orders)
FROM $customer_report r
JOIN $order_count_rows USING (customer_id)
WHERE customer_name IS NULL OR length(rtrim(customer_name, ' ')) <= 100
