WITH ranked AS $customer_wine_rank
SELECT a.customer_id, a.wine_id, a.wine_name, a.winery_name, a.order_count,
       b.wine_id AS runner_up_id,
       CASE WHEN b.wine_id IS NULL THEN 'only'
            WHEN a.order_count <> b.order_count THEN 'count'
            WHEN a.latest_order IS DISTINCT FROM b.latest_order THEN 'date'
            WHEN a.wine_name IS DISTINCT FROM b.wine_name THEN 'name'
            ELSE 'id' END AS decided_by
FROM ranked a
LEFT JOIN ranked b ON b.customer_id = a.customer_id AND b.wine_rank = 2
WHERE a.wine_rank = 1
