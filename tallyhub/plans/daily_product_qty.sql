-- Quantity sold per product and order date over distinct order lines.
SELECT CAST(h.order_date AS DATE) AS order_date, l.product_id, CAST(SUM(l.order_qty) AS BIGINT) AS qty
FROM (SELECT DISTINCT * FROM order_details) l
JOIN order_headers h ON h.sales_order_id = l.sales_order_id
GROUP BY 1, 2
