-- Purchases and their exact sum for every wine, sold or not.
SELECT wine_id, count(order_id) AS purchases, coalesce(sum(amount), 0) AS amount
FROM wine
LEFT JOIN $purchases USING (wine_id)
GROUP BY wine_id
