-- Every match of an order row, a line and the line's wine, with its exact amount.
SELECT order_id, customer_id, order_date, quantity, discount, l.recorded_at, w.*,
       CAST(quantity AS DECIMAL(19, 0)) * price * (1 - coalesce(discount, 0) * 0.01) AS amount
FROM customer_order
JOIN order_line l USING (order_id)
JOIN wine w USING (wine_id)
