SELECT customer_id,
       CAST(coalesce(sum(amount * no_grape_weight), 0) AS DECIMAL(38, 2)) AS total_spent_no_grape
FROM shop_customer
SEMI JOIN customer_order USING (customer_id)
LEFT JOIN $purchases USING (customer_id)
LEFT JOIN $no_grape_weights USING (wine_id)
GROUP BY customer_id
