-- Distinct order lines that arrived more than a day after their order.
WITH j AS (
  SELECT l.sales_order_id, l.line_no, l.product_id, h.order_date, l.arrived_at,
         CAST(trunc((epoch_us(l.arrived_at) - epoch_us(h.order_date)) / 1000000) AS BIGINT) AS lag_seconds
  FROM (SELECT DISTINCT * FROM order_details) l
  JOIN order_headers h ON h.sales_order_id = l.sales_order_id)
SELECT * FROM j WHERE lag_seconds > 86400
