-- Order counts per salesperson full name, one column per weekday (d1 = Sunday).
SELECT r.last_name || ', ' || r.first_name AS full_name,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 0) AS d1,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 1) AS d2,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 2) AS d3,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 3) AS d4,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 4) AS d5,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 5) AS d6,
       COUNT(*) FILTER (WHERE dayofweek(h.order_date) = 6) AS d7
FROM order_headers h JOIN sales_reps r ON r.salesperson_id = h.salesperson_id
GROUP BY 1
