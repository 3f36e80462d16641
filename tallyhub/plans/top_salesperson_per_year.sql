-- Each year's salesperson(s) with the highest exact summed order value.
WITH s AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, salesperson_id, SUM(total_due) AS exact
  FROM order_headers WHERE salesperson_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT s.*, r.bonus FROM s JOIN sales_reps r ON r.salesperson_id = s.salesperson_id),
k AS (SELECT *, DENSE_RANK() OVER (PARTITION BY year ORDER BY exact DESC) AS rnk FROM j)
SELECT CAST(ROUND(exact, 0) AS BIGINT) AS yearly_sales, bonus, salesperson_id, year
FROM k WHERE rnk = 1
