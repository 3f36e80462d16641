-- Order counts per salesperson full name and weekday (Sunday = 1).
SELECT r.last_name || ', ' || r.first_name AS full_name,
       CAST(dayofweek(h.order_date) + 1 AS INTEGER) AS weekday,
       COUNT(*) AS total_orders
FROM order_headers h JOIN sales_reps r ON r.salesperson_id = h.salesperson_id
GROUP BY 1, 2
