SELECT customer_id, total_orders FROM $customer_order_counts
