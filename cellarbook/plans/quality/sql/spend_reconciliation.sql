WITH valued AS (
    SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN w.wine_id IS NULL THEN 'unknown_wine'
                WHEN quantity IS NULL OR price IS NULL THEN 'no_amount'
                ELSE 'counted' END AS outcome,
           CAST(quantity AS DECIMAL(19, 0)) * price * (1 - coalesce(discount, 0) * 0.01) AS worth,
           copies
    FROM order_line l
    LEFT JOIN (SELECT order_id, customer_id, count(*) AS copies FROM customer_order GROUP BY ALL) o
        ON o.order_id = l.order_id
    LEFT JOIN shop_customer c ON c.customer_id = o.customer_id
    LEFT JOIN wine w ON w.wine_id = l.wine_id
)
SELECT outcome, count(*) AS line_count, coalesce(sum(worth), 0) AS amount,
       coalesce(sum(worth * (copies - 1)), 0) AS repeat_amount
FROM valued
GROUP BY outcome
