-- Each year's products in the top three quantity ranks, with their combined quantity.
WITH lines AS (SELECT DISTINCT * FROM order_details),
qty AS (
  SELECT CAST(year(h.order_date) AS INTEGER) AS year, l.product_id, SUM(l.order_qty) AS qty
  FROM lines l JOIN order_headers h ON h.sales_order_id = l.sales_order_id
  GROUP BY 1, 2),
ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY year ORDER BY qty DESC) AS rnk FROM qty)
SELECT year, CAST(SUM(qty) AS BIGINT) AS total_qty,
       string_agg(CAST(product_id AS VARCHAR), ', ' ORDER BY rnk, product_id) AS product_ids
FROM ranked WHERE rnk <= 3 GROUP BY year
