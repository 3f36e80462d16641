-- Total order value per territory for October 2023, as a whole number.
SELECT h.territory_id, n.n_name AS territory_name,
       CAST(ROUND(SUM(h.total_due), 0) AS BIGINT) AS total_sale
FROM order_headers h JOIN nation n ON n.n_nationkey = h.territory_id
WHERE h.order_date >= TIMESTAMP '2023-10-01 00:00:00' AND h.order_date < TIMESTAMP '2023-11-01 00:00:00'
GROUP BY 1, 2
