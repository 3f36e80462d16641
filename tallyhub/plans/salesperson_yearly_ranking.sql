-- Every salesperson's yearly sales with their dense rank in that year.
WITH s AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, salesperson_id, SUM(total_due) AS exact
  FROM order_headers WHERE salesperson_id IS NOT NULL GROUP BY 1, 2)
SELECT s.year, s.salesperson_id, CAST(ROUND(s.exact, 0) AS BIGINT) AS yearly_sales,
       CAST(DENSE_RANK() OVER (PARTITION BY s.year ORDER BY s.exact DESC) AS INTEGER) AS rank,
       r.bonus
FROM s JOIN sales_reps r ON r.salesperson_id = s.salesperson_id
