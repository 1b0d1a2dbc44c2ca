WITH ranked AS (
    SELECT order_month, CAST(row_number() OVER preference AS INTEGER) AS wine_rank, wine_id,
           wine_name, count(*) AS purchases
    FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM $purchases)
    SEMI JOIN winery USING (winery_id)
    WHERE order_date IS NOT NULL
    GROUP BY order_month, wine_id, wine_name
    WINDOW preference AS (
        PARTITION BY order_month
        ORDER BY count(*) DESC, max(order_date) DESC, wine_name NULLS LAST, wine_id)
)
SELECT r.*, p.wine_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.wine_id = r.wine_id AND p.order_month = r.order_month - INTERVAL 1 MONTH
WHERE r.wine_rank <= 10
