SELECT customer_id, total_spent, total_spent_no_grape, total_orders, wine_id AS favorite_wine_id
FROM $customer_figures
WHERE total_orders > 0
