SELECT DISTINCT request_id,
       customer_id AS t_customer_id,
       customer_name AS t_customer_name,
       total_spent AS t_total_spent,
       total_spent_no_grape AS t_total_spent_no_grape,
       total_orders AS t_total_orders,
       favorite_wine_name AS t_favorite_wine_name,
       favorite_winery_name AS t_favorite_winery_name,
       customer_id BETWEEN -32768 AND 32767 AS fits_smallint
FROM report_request
JOIN $customer_report USING (customer_id)
