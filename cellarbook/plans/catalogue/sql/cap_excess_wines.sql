SELECT wine_id, vintage, pdo_id, CAST(amount AS DECIMAL(38, 2)) AS revenue,
       CAST(row_number() OVER (PARTITION BY vintage, pdo_id ORDER BY revenue DESC, wine_id)
            AS INTEGER) AS group_rank
FROM wine
JOIN $wine_groups USING (vintage, pdo_id)
JOIN $wine_sales USING (wine_id)
WHERE NOT exempt
QUALIFY group_rank > 3
