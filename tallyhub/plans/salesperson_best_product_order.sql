-- Best products of each salesperson paired with their largest orders above 450 units.
WITH lines AS (
  SELECT l.*, h.salesperson_id
  FROM (SELECT DISTINCT * FROM order_details) l
  JOIN order_headers h ON h.sales_order_id = l.sales_order_id
  WHERE h.salesperson_id IS NOT NULL),
p AS (SELECT salesperson_id, product_id, SUM(order_qty) AS q FROM lines GROUP BY 1, 2),
bp AS (SELECT * FROM p WHERE q = (SELECT MAX(q) FROM p p2 WHERE p2.salesperson_id = p.salesperson_id)),
o AS (SELECT salesperson_id, sales_order_id, SUM(order_qty) AS q FROM lines GROUP BY 1, 2
      HAVING SUM(order_qty) > 450),
bo AS (SELECT * FROM o WHERE q = (SELECT MAX(q) FROM o o2 WHERE o2.salesperson_id = o.salesperson_id))
SELECT bp.salesperson_id, bp.product_id, bo.sales_order_id
FROM bp JOIN bo ON bo.salesperson_id = bp.salesperson_id
ORDER BY 1, 2, 3
