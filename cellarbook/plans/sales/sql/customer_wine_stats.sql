SELECT customer_id, wine_id, wine_name, winery_name, count(*) AS order_count,
       max(order_date) AS latest_order
FROM $purchases
SEMI JOIN shop_customer USING (customer_id)
JOIN winery USING (winery_id)
GROUP BY ALL
