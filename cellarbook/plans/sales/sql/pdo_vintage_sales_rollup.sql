SELECT CASE grouping(pdo_id, vintage) WHEN 0 THEN 'group' WHEN 1 THEN 'pdo' ELSE 'total' END
           AS grain,
       pdo_id, vintage, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM $purchases
GROUP BY ROLLUP (pdo_id, vintage)
HAVING count(*) > 0
