WITH spend AS (
    SELECT customer_id, winery_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS spent
    FROM $purchases
    SEMI JOIN winery USING (winery_id)
    GROUP BY ALL
), greatest_spend AS (
    SELECT *
    FROM spend
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, winery_id) = 1
)
SELECT customer_id, f.winery_id AS favorite_winery_id, f.spent AS favorite_winery_spent,
       t.winery_id AS top_winery_id, t.spent AS top_winery_spent,
       f.winery_id = t.winery_id AS same_winery
FROM $favorite_wine
JOIN wine USING (wine_id)
JOIN spend f USING (customer_id, winery_id)
JOIN greatest_spend t USING (customer_id)
