WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY wine_id) AS orders
    FROM (SELECT DISTINCT order_id, wine_id FROM $purchases)
)
SELECT a.wine_id AS wine_a, b.wine_id AS wine_b, count(*) AS shared_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.wine_id < b.wine_id
GROUP BY a.wine_id, b.wine_id, a.orders, b.orders
HAVING count(*) >= 3
