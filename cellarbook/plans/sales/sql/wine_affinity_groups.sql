WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([wine_a, wine_b]) AS wine_id, unnest([wine_b, wine_a]) AS other
    FROM $wines_bought_together
    WHERE 10 * shared_orders >= orders_a + orders_b - shared_orders
), reachable (wine_id, other) AS (
    SELECT wine_id, wine_id FROM edges
    UNION
    SELECT r.wine_id, e.other FROM reachable r JOIN edges e ON e.wine_id = r.other
)
SELECT wine_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM edges e WHERE e.wine_id = r.wine_id) AS links
FROM reachable r
GROUP BY wine_id
