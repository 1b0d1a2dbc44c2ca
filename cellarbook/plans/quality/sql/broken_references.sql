SELECT 'customer_order' AS table_name, 'customer_id' AS column_name, customer_id AS missing_id,
       count(*) AS row_count
FROM customer_order ANTI JOIN shop_customer USING (customer_id) GROUP BY customer_id
UNION ALL SELECT 'order_line', 'order_id', order_id, count(*)
FROM order_line ANTI JOIN customer_order USING (order_id) GROUP BY order_id
UNION ALL SELECT 'order_line', 'wine_id', wine_id, count(*)
FROM order_line ANTI JOIN wine USING (wine_id) GROUP BY wine_id
UNION ALL SELECT 'wine_grape', 'wine_id', wine_id, count(*)
FROM wine_grape ANTI JOIN wine USING (wine_id) GROUP BY wine_id
UNION ALL SELECT 'wine', 'winery_id', winery_id, count(*)
FROM wine ANTI JOIN winery USING (winery_id) GROUP BY winery_id
UNION ALL SELECT 'wine', 'pdo_id', pdo_id, count(*)
FROM wine ANTI JOIN pdo USING (pdo_id) GROUP BY pdo_id
