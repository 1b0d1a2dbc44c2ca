WITH bought AS (SELECT * FROM $purchases SEMI JOIN shop_customer USING (customer_id)),
best_sellers AS (
    SELECT winery_id, wine_id AS top_wine_id
    FROM bought
    GROUP BY winery_id, wine_id, wine_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY winery_id
        ORDER BY count(*) DESC, max(order_date) DESC NULLS FIRST, wine_name NULLS LAST, wine_id)
), fan_counts AS (
    SELECT winery_id, count(*) AS fans FROM $favorite_wine JOIN wine USING (wine_id) GROUP BY ALL
)
SELECT winery_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS buyers,
       top_wine_id, coalesce(fans, 0) AS fans
FROM winery
LEFT JOIN bought USING (winery_id)
LEFT JOIN best_sellers USING (winery_id)
LEFT JOIN fan_counts USING (winery_id)
GROUP BY ALL
