-- The report's figures for every customer before they are fitted, and the first finding.
SELECT *, CASE
    WHEN length(rtrim(customer_name, ' ')) > 255 THEN 'name_too_long'
    WHEN total_orders = 0 THEN 'no_orders'
    WHEN abs(total_spent) >= 100000000 OR abs(total_spent_no_grape) >= 100000000
        THEN 'total_overflow'
    WHEN length(rtrim(wine_name, ' ')) > 100 OR length(rtrim(winery_name, ' ')) > 100
        THEN 'favorite_too_long'
    END AS code
FROM shop_customer
JOIN $order_count_distinct USING (customer_id)
LEFT JOIN $total_spent USING (customer_id)
LEFT JOIN $total_spent_no_grape USING (customer_id)
LEFT JOIN (SELECT * FROM $customer_wine_rank WHERE wine_rank = 1) USING (customer_id)
