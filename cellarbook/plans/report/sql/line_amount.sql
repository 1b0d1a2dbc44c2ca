SELECT order_id, wine_id, quantity, price, discount,
       CAST(CAST(quantity AS DECIMAL(19, 0)) * price * (1 - coalesce(discount, 0) * 0.01)
            AS DECIMAL(38, 6)) AS amount
FROM order_line
JOIN wine USING (wine_id)
