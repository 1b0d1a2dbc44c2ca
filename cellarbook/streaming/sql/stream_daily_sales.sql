SELECT order_date, count(*) AS purchases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (late) AS late_purchases,
       CAST(coalesce(sum(amount) FILTER (late), 0) AS DECIMAL(38, 2)) AS late_revenue
FROM (SELECT *, CAST(recorded_at AS DATE) > order_date AS late FROM $purchases)
GROUP BY order_date
