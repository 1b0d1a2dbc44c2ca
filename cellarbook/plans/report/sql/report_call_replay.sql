WITH calls AS (SELECT DISTINCT request_id, customer_id, requested_at FROM report_request),
orders AS (
    SELECT * FROM calls JOIN customer_order USING (customer_id) WHERE recorded_at <= requested_at
),
seen AS (
    SELECT request_id, order_date, w.*, no_grape_weight,
           CAST(quantity AS DECIMAL(19, 0)) * price * (1 - coalesce(discount, 0) * 0.01) AS amount
    FROM orders
    JOIN order_line l USING (order_id)
    JOIN wine w USING (wine_id)
    JOIN $no_grape_weights USING (wine_id)
    WHERE l.recorded_at <= requested_at
),
counts AS (SELECT request_id, count(DISTINCT order_id) AS orders FROM orders GROUP BY ALL),
sums AS (
    SELECT request_id, sum(amount) AS exact, sum(amount * no_grape_weight) AS exact_no_grape
    FROM seen GROUP BY ALL
),
favorites AS (
    SELECT request_id, wine_name, winery_name
    FROM seen JOIN winery USING (winery_id)
    GROUP BY request_id, wine_id, wine_name, winery_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id
        ORDER BY count(*) DESC, max(order_date) DESC NULLS FIRST, wine_name NULLS LAST, wine_id)
),
judged AS (
    SELECT *,
           if(orders > 0, CAST(coalesce(exact, 0) AS DECIMAL(38, 2)), NULL) AS spent,
           if(orders > 0, CAST(coalesce(exact_no_grape, 0) AS DECIMAL(38, 2)), NULL) AS no_grape,
           CASE WHEN known IS NULL THEN 'unknown_customer'
                WHEN length(rtrim(customer_name, ' ')) > 255
                  OR abs(spent) >= 100000000 OR abs(no_grape) >= 100000000
                  OR length(rtrim(wine_name, ' ')) > 100 OR length(rtrim(winery_name, ' ')) > 100
                THEN 'unfit' ELSE 'written' END AS outcome
    FROM calls
    LEFT JOIN (SELECT *, true AS known FROM shop_customer) USING (customer_id)
    LEFT JOIN counts USING (request_id)
    LEFT JOIN sums USING (request_id)
    LEFT JOIN favorites USING (request_id)
),
written AS (
    SELECT request_id,
           substring(customer_name, 1, 255) AS customer_name,
           CAST(spent AS DECIMAL(10, 2)) AS total_spent,
           CAST(no_grape AS DECIMAL(10, 2)) AS total_spent_no_grape,
           CAST(coalesce(orders, 0) AS INTEGER) AS total_orders,
           substring(wine_name, 1, 100) AS favorite_wine_name,
           substring(winery_name, 1, 100) AS favorite_winery_name,
           1 = row_number() OVER (
               PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) AS is_last
    FROM judged WHERE outcome = 'written'
)
SELECT request_id, customer_id, outcome, w.* EXCLUDE (request_id, is_last),
       coalesce(is_last, false) AS still_stored
FROM judged LEFT JOIN written w USING (request_id)
