-- Per territory and year, the products in the top three quantity ranks.
WITH lines AS (SELECT DISTINCT * FROM order_details),
qty AS (
  SELECT h.territory_id, CAST(year(h.order_date) AS INTEGER) AS year, l.product_id,
         SUM(l.order_qty) AS qty
  FROM lines l JOIN order_headers h ON h.sales_order_id = l.sales_order_id
  WHERE h.territory_id IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY territory_id, year ORDER BY qty DESC) AS rnk FROM qty)
SELECT territory_id, year, CAST(SUM(qty) AS BIGINT) AS total_qty,
       string_agg(CAST(product_id AS VARCHAR), ', ' ORDER BY rnk, product_id) AS product_ids
FROM ranked WHERE rnk <= 3 GROUP BY territory_id, year
