SELECT customer_id, order_rows FROM $customer_order_counts
