SELECT order_id, customer_id, order_date, wine_id, winery_name
FROM $purchases
JOIN winery USING (winery_id)
