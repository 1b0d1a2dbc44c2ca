WITH rated AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(coalesce(discount, 0) AS DECIMAL(5, 2)) AS discount,
           CAST(quantity AS DECIMAL(19, 0)) * price AS list_value, amount
    FROM $purchases
)
SELECT order_month, discount, count(*) AS purchases,
       CAST(coalesce(sum(list_value), 0) AS DECIMAL(38, 2)) AS gross,
       CAST(coalesce(sum(list_value * discount * 0.01), 0) AS DECIMAL(38, 2)) AS discount_cost,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS net,
       discount < 0 OR discount > 100 AS out_of_range
FROM rated
GROUP BY order_month, discount
