WITH fresh AS $customer_report
SELECT f.*, CASE WHEN s.customer_id IS NULL THEN 'inserted'
                 WHEN f IS NOT DISTINCT FROM s THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM fresh f
LEFT JOIN report_customer s ON s.customer_id = f.customer_id
UNION ALL
SELECT *, 'kept' FROM report_customer ANTI JOIN fresh USING (customer_id)
