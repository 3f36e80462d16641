-- For every order date, the catalogue product(s) sold in the smallest quantity.
WITH lines AS (SELECT DISTINCT * FROM order_details),
daily AS (
  SELECT CAST(h.order_date AS DATE) AS order_date, l.product_id, SUM(l.order_qty) AS total_qty
  FROM lines l JOIN order_headers h ON h.sales_order_id = l.sales_order_id
  WHERE l.product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2),
lowest AS (SELECT order_date, MIN(total_qty) AS m FROM daily GROUP BY 1)
SELECT d.product_id, p.name, d.order_date, CAST(d.total_qty AS BIGINT) AS total_qty
FROM daily d
JOIN lowest w ON w.order_date = d.order_date AND w.m = d.total_qty
JOIN products p ON p.product_id = d.product_id
