-- Companions in the top three ranks by number of shared orders, and their share of the product's orders.
WITH held AS (
  SELECT DISTINCT sales_order_id, product_id FROM order_details
  WHERE sales_order_id IN (SELECT sales_order_id FROM order_headers)),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY orders_together DESC) AS INT) AS rank FROM pairs)
SELECT r.product_id, r.companion_id, r.orders_together,
       r.orders_together / (SELECT COUNT(*) FROM held h WHERE h.product_id = r.product_id) AS share, r.rank
FROM ranked r WHERE r.rank <= 3
