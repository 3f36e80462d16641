-- Per territory: distinct products, highest and total order value, three largest orders.
WITH lines AS (
  SELECT l.*, h.salesperson_id, h.territory_id, h.total_due
  FROM (SELECT DISTINCT * FROM order_details) l
  JOIN order_headers h ON h.sales_order_id = l.sales_order_id),
s AS (
  SELECT territory_id, COUNT(DISTINCT product_id) AS unique_products,
         MAX(total_due) AS hi, SUM(total_due) AS tot
  FROM lines WHERE salesperson_id IS NOT NULL
  GROUP BY territory_id HAVING SUM(total_due) > 1200000),
oq AS (SELECT territory_id, sales_order_id, SUM(order_qty) AS q FROM lines
       WHERE territory_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY territory_id ORDER BY q DESC) AS rnk FROM oq),
t AS (SELECT territory_id,
             string_agg(CAST(sales_order_id AS VARCHAR), ', ' ORDER BY rnk, sales_order_id) AS top_orders
      FROM r WHERE rnk <= 3 GROUP BY 1)
SELECT s.territory_id, CAST(s.unique_products AS BIGINT) AS unique_products,
       CAST(ROUND(s.hi, 0) AS BIGINT) AS highest_order, CAST(ROUND(s.tot, 0) AS BIGINT) AS total_sales,
       t.top_orders
FROM s LEFT JOIN t ON t.territory_id = s.territory_id
