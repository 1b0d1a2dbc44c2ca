WITH bought AS (SELECT *, year(order_date) AS order_year FROM $purchases),
years AS (
    SELECT customer_id, year(order_date) AS order_year, count(DISTINCT order_id) AS total_orders
    FROM customer_order
    SEMI JOIN shop_customer USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), spend AS (
    SELECT customer_id, order_year, sum(amount) AS spent, sum(amount * no_grape_weight) AS no_grape
    FROM bought
    JOIN $no_grape_weights USING (wine_id)
    GROUP BY ALL
), favorites AS (
    SELECT customer_id, order_year, wine_id
    FROM bought
    SEMI JOIN winery USING (winery_id)
    GROUP BY customer_id, order_year, wine_id, wine_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, order_year
        ORDER BY count(*) DESC, max(order_date) DESC, wine_name NULLS LAST, wine_id)
)
SELECT customer_id, CAST(order_year AS INTEGER) AS order_year,
       CAST(coalesce(spent, 0) AS DECIMAL(38, 2)) AS total_spent,
       CAST(coalesce(no_grape, 0) AS DECIMAL(38, 2)) AS total_spent_no_grape,
       total_orders, wine_id AS favorite_wine_id
FROM years
LEFT JOIN spend USING (customer_id, order_year)
LEFT JOIN favorites USING (customer_id, order_year)
