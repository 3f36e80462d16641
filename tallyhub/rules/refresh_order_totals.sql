-- Amount before tax per order over its distinct lines (orders that exist only).
SELECT l.sales_order_id, CAST(SUM(l.order_qty * l.unit_price) AS DECIMAL(38, 4)) AS amount_before_tax
FROM (SELECT DISTINCT * FROM order_details) l
WHERE l.sales_order_id IN (SELECT sales_order_id FROM order_headers)
GROUP BY l.sales_order_id
