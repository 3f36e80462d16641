-- Named customers above id 25000 labelled by their number of orders.
WITH c AS (SELECT customer_id, COUNT(*) AS total_orders FROM order_headers GROUP BY customer_id)
SELECT a.customer_id, a.territory_id, a.first_name, a.last_name, c.total_orders,
       CASE WHEN c.total_orders = 1 THEN 'One Order'
            WHEN c.total_orders BETWEEN 2 AND 5 THEN 'Regular'
            WHEN c.total_orders BETWEEN 6 AND 10 THEN 'Often'
            WHEN c.total_orders > 10 THEN 'Loyal' END AS loyalty
FROM accounts a JOIN c ON c.customer_id = a.customer_id
WHERE a.customer_id > 25000 AND a.person_id IS NOT NULL
