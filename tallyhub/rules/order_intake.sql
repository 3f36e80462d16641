-- Orders from 2024 on, numbered after the earlier ones, with the totals of their lines.
WITH a AS (
  SELECT sales_order_id, customer_id, order_date FROM order_headers
  WHERE order_date >= TIMESTAMP '2024-01-01' AND customer_id IN (SELECT customer_id FROM accounts)),
l AS (SELECT sales_order_id, COUNT(*) AS lines, SUM(order_qty * unit_price) AS amount
      FROM (SELECT DISTINCT * FROM order_details) GROUP BY 1)
SELECT (SELECT COALESCE(MAX(sales_order_id), 0) FROM order_headers WHERE order_date < TIMESTAMP '2024-01-01')
       + row_number() OVER (ORDER BY a.order_date, a.sales_order_id) AS new_order_id,
       a.sales_order_id, a.customer_id, COALESCE(l.lines, 0) AS lines,
       CASE WHEN l.lines IS NULL THEN 0 ELSE l.amount END AS amount_before_tax
FROM a LEFT JOIN l ON l.sales_order_id = a.sales_order_id
