WITH bought AS MATERIALIZED (SELECT *, row_number() OVER () AS purchase FROM $purchases),
repriced AS (
    SELECT customer_id, amount, u.seq, if(u.seq IS NULL, p.price, u.price)
           * CAST(quantity AS DECIMAL(19, 0)) * (1 - coalesce(discount, 0) * 0.01) AS dated
    FROM bought p
    SEMI JOIN shop_customer USING (customer_id)
    LEFT JOIN $price_updates u ON u.wine_id = p.wine_id AND CAST(changed_at AS DATE) <= order_date
    QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY changed_at DESC, u.seq DESC) = 1
)
SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS spent_at_stored_price,
       CAST(coalesce(sum(dated), 0) AS DECIMAL(38, 2)) AS spent_at_order_price,
       count(seq) AS repriced_purchases
FROM repriced
GROUP BY customer_id
