-- The loyalty population dense-ranked by order count within each territory.
WITH c AS (SELECT customer_id, COUNT(*) AS total_orders FROM order_headers GROUP BY customer_id)
SELECT a.customer_id, a.territory_id, a.first_name, a.last_name, c.total_orders,
       CAST(DENSE_RANK() OVER (PARTITION BY a.territory_id ORDER BY c.total_orders DESC) AS INTEGER) AS rank
FROM accounts a JOIN c ON c.customer_id = a.customer_id
WHERE a.customer_id > 25000 AND a.person_id IS NOT NULL
