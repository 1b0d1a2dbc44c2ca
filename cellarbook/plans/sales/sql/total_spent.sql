SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS total_spent
FROM shop_customer
SEMI JOIN customer_order USING (customer_id)
LEFT JOIN $purchases USING (customer_id)
GROUP BY customer_id
