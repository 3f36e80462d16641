-- Consecutive new ids for orders from 2024 on, after the highest earlier id.
SELECT sales_order_id,
       CAST((SELECT COALESCE(MAX(sales_order_id), 0) FROM order_headers
             WHERE order_date < TIMESTAMP '2024-01-01 00:00:00')
            + ROW_NUMBER() OVER (ORDER BY order_date, sales_order_id) AS BIGINT) AS new_order_id
FROM order_headers WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00'
