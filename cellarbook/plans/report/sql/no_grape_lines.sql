SELECT order_id, customer_id, wine_id, amount, no_grape_weight
FROM $priced_order_lines
WHERE no_grape_weight > 0
