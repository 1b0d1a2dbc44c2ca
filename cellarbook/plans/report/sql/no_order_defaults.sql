SELECT * FROM $customer_report WHERE total_orders = 0
