-- Customers won per month who order again some months later.
WITH o AS (SELECT h.customer_id, h.total_due, CAST(date_trunc('month', h.order_date) AS DATE) AS m
           FROM order_headers h WHERE h.customer_id IN (SELECT customer_id FROM accounts)),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM o GROUP BY 1),
g AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.m) AS INTEGER) AS months_since,
             COUNT(DISTINCT o.customer_id) AS customers, SUM(o.total_due) AS order_value
      FROM o JOIN c ON c.customer_id = o.customer_id GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.customers,
       g.customers / (SELECT COUNT(*) FROM c WHERE c.cohort_month = g.cohort_month) AS share, g.order_value
FROM g
