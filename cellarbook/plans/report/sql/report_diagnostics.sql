WITH calls AS (
    SELECT DISTINCT request_id, r.customer_id,
           if(f.customer_id IS NULL, 'unknown_customer', f.code) AS code,
           coalesce(CAST(r.customer_id AS VARCHAR), '<NULL>') AS printed
    FROM report_request r
    LEFT JOIN $customer_figures f ON f.customer_id = r.customer_id
)
SELECT request_id, customer_id, if(code = 'no_orders', 'notice', 'error') AS severity, code,
       CASE code
           WHEN 'unknown_customer'
               THEN 'No existe ningún cliente con el identificador [' || printed || ']'
           WHEN 'no_orders' THEN 'El cliente ' || printed || ' no tiene pedidos.'
       END AS message
FROM calls
WHERE code IS NOT NULL
