-- Total order value for every territory and calendar month.
SELECT h.territory_id, n.n_name AS territory_name,
       CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
       CAST(ROUND(SUM(h.total_due), 0) AS BIGINT) AS total_sale
FROM order_headers h JOIN nation n ON n.n_nationkey = h.territory_id
GROUP BY 1, 2, 3, 4
