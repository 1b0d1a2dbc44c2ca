SELECT wine_id, no_grape_weight, known_grapes, purchases, CAST(amount AS DECIMAL(38, 2)) AS revenue,
       CAST(amount * no_grape_weight AS DECIMAL(38, 2)) AS counted_revenue,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM $no_grape_weights
JOIN $wine_sales USING (wine_id)
WHERE no_grape_weight > 0
