-- Customers, orders and order value per home territory and loyalty group.
WITH p AS (
  SELECT a.customer_id, a.territory_id, COUNT(h.sales_order_id) AS n, SUM(h.total_due) AS v
  FROM accounts a LEFT JOIN order_headers h ON h.customer_id = a.customer_id
  WHERE a.person_id IS NOT NULL GROUP BY 1, 2)
SELECT territory_id,
       CASE WHEN n = 0 THEN 'No Order' WHEN n = 1 THEN 'One Order' WHEN n <= 5 THEN 'Regular'
            WHEN n <= 10 THEN 'Often' ELSE 'Loyal' END AS loyalty,
       COUNT(*) AS customers, CAST(SUM(n) AS BIGINT) AS total_orders, COALESCE(SUM(v), 0) AS order_value
FROM p GROUP BY 1, 2
