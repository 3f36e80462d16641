-- One row per salesperson element of the territory sales documents.
WITH s AS (
  SELECT territory_id, salesperson_id, SUM(total_due) AS t FROM order_headers
  WHERE territory_id IS NOT NULL AND salesperson_id IS NOT NULL GROUP BY 1, 2)
SELECT s.territory_id, n.n_name AS name, s.salesperson_id, r.last_name,
       CAST(ROUND(s.t, 0) AS BIGINT) AS total_sales
FROM s JOIN sales_reps r ON r.salesperson_id = s.salesperson_id
LEFT JOIN nation n ON n.n_nationkey = s.territory_id
