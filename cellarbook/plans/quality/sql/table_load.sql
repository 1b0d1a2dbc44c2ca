WITH cells AS (
    SELECT 'shop_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_order', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_order)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_line', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_line)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'wine', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wine)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'winery', * FROM (SELECT COLUMNS(*)::VARCHAR FROM winery)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'wine_grape', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wine_grape)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pdo', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pdo)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS null_count,
       count(*) FILTER (length(rtrim(cell, ' ')) > if(column_name = 'customer_name', 255, 100))
           AS too_long
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN
    ('shop_customer', 'customer_order', 'order_line', 'wine', 'winery', 'wine_grape', 'pdo')
GROUP BY ALL
