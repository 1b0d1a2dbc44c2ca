SELECT customer_id,
       substring(customer_name, 1, 255) AS customer_name,
       CAST(total_spent AS DECIMAL(10, 2)) AS total_spent,
       CAST(total_spent_no_grape AS DECIMAL(10, 2)) AS total_spent_no_grape,
       CAST(total_orders AS INTEGER) AS total_orders,
       substring(wine_name, 1, 100) AS favorite_wine_name,
       substring(winery_name, 1, 100) AS favorite_winery_name
FROM $customer_figures
WHERE code IS NULL OR code = 'no_orders'
