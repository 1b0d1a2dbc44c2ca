SELECT order_id, customer_id, order_date, wine_id, quantity, price, discount,
       CAST(amount AS DECIMAL(38, 6)) AS amount, y.winery_id IS NOT NULL AS has_winery,
       winery_name, no_grape_weight
FROM $purchases p
JOIN $no_grape_weights USING (wine_id)
LEFT JOIN winery y ON y.winery_id = p.winery_id
