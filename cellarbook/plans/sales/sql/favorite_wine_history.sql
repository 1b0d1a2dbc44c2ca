WITH daily AS (
    SELECT customer_id, wine_id, wine_name, order_date, count(*) AS purchases
    FROM $purchases
    SEMI JOIN shop_customer USING (customer_id)
    SEMI JOIN winery USING (winery_id)
    GROUP BY ALL
), favorites AS (
    SELECT d.customer_id, valid_from, wine_id
    FROM (SELECT DISTINCT customer_id, order_date AS valid_from FROM daily) d
    JOIN daily ON daily.customer_id = d.customer_id AND order_date <= valid_from
    GROUP BY d.customer_id, valid_from, wine_id, wine_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY d.customer_id, valid_from
        ORDER BY sum(purchases) DESC, max(order_date) DESC, wine_name NULLS LAST, wine_id)
), starts AS (
    SELECT *
    FROM favorites
    QUALIFY wine_id IS DISTINCT FROM
        lag(wine_id) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, wine_id
FROM starts
