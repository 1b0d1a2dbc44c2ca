WITH compared AS (
    SELECT customer_id,
           CASE WHEN s.customer_id IS NULL THEN 'missing'
                WHEN f.customer_id IS NOT NULL THEN 'stale'
                WHEN s.customer_id IN (SELECT customer_id FROM shop_customer) THEN 'unfit'
                ELSE 'orphan' END AS status,
           concat_ws(',',
               if(f.customer_name IS DISTINCT FROM s.customer_name, 'customer_name', NULL),
               if(f.total_spent IS DISTINCT FROM s.total_spent, 'total_spent', NULL),
               if(f.total_spent_no_grape IS DISTINCT FROM s.total_spent_no_grape,
                  'total_spent_no_grape', NULL),
               if(f.total_orders IS DISTINCT FROM s.total_orders, 'total_orders', NULL),
               if(f.favorite_wine_name IS DISTINCT FROM s.favorite_wine_name,
                  'favorite_wine_name', NULL),
               if(f.favorite_winery_name IS DISTINCT FROM s.favorite_winery_name,
                  'favorite_winery_name', NULL)) AS changed,
           f.total_spent - s.total_spent AS spent_difference
    FROM $customer_report f
    FULL JOIN report_customer s USING (customer_id)
)
SELECT customer_id, status, if(status = 'stale', changed, NULL) AS changed_columns, spent_difference
FROM compared
WHERE status <> 'stale' OR changed <> ''
