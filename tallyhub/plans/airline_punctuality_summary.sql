-- Early, on-time and late flight counts per airline.
WITH s AS (
  SELECT airline_id,
         CASE WHEN actual_time > schedule_time THEN 'Late'
              WHEN actual_time < schedule_time THEN 'Early' ELSE 'On Time' END AS status
  FROM flights WHERE actual_time IS NOT NULL)
SELECT airline_id,
       COUNT(*) FILTER (WHERE status = 'Early') AS early,
       COUNT(*) FILTER (WHERE status = 'On Time') AS on_time,
       COUNT(*) FILTER (WHERE status = 'Late') AS late,
       COUNT(*) AS reported
FROM s GROUP BY airline_id
