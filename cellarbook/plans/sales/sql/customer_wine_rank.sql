SELECT *, CAST(row_number() OVER preference AS INTEGER) AS wine_rank
FROM $customer_wine_stats
WINDOW preference AS (
    PARTITION BY customer_id
    ORDER BY order_count DESC, latest_order DESC NULLS FIRST, wine_name NULLS LAST, wine_id)
