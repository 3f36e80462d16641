-- Distinct order lines that pass every load rule.
WITH l AS (SELECT DISTINCT * FROM order_details),
k AS (SELECT sales_order_id, line_no, COUNT(*) AS c FROM l GROUP BY 1, 2)
SELECT l.* FROM l
JOIN k ON k.sales_order_id IS NOT DISTINCT FROM l.sales_order_id AND k.line_no IS NOT DISTINCT FROM l.line_no
WHERE l.sales_order_id IS NOT NULL AND l.product_id IS NOT NULL AND l.order_qty IS NOT NULL
  AND l.unit_price IS NOT NULL AND l.order_qty > 0
  AND l.sales_order_id IN (SELECT sales_order_id FROM order_headers)
  AND l.product_id IN (SELECT product_id FROM products)
  AND k.c = 1
