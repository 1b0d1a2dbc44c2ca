SELECT customer_id, arg_min(wine_id, wine_rank) AS binary_wine_id,
       first(wine_id ORDER BY order_count DESC, latest_order DESC NULLS FIRST,
                              wine_name COLLATE es NULLS LAST, wine_id) AS spanish_wine_id
FROM $customer_wine_rank
GROUP BY customer_id
HAVING binary_wine_id <> spanish_wine_id
