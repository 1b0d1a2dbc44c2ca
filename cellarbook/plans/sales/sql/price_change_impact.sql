WITH proposals AS (
    SELECT * FROM $price_updates QUALIFY seq = max(seq) OVER (PARTITION BY wine_id)
), repriced AS (
    SELECT customer_id, amount, if(u.seq IS NULL, p.price, u.price)
           * CAST(quantity AS DECIMAL(19, 0)) * (1 - coalesce(discount, 0) * 0.01) AS proposed
    FROM $purchases p
    SEMI JOIN shop_customer USING (customer_id)
    LEFT JOIN proposals u USING (wine_id)
)
SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS current_spent,
       CAST(coalesce(sum(proposed), 0) AS DECIMAL(38, 2)) AS proposed_spent,
       proposed_spent - current_spent AS difference
FROM repriced
GROUP BY customer_id
HAVING difference <> 0
