-- The status board for airline AL00 and status early (case and trailing blanks ignored).
WITH b AS (
  SELECT flight_id, airline_id, airline_name, origin, destination, schedule_time, actual_time,
         CASE WHEN actual_time > schedule_time THEN 'Late'
              WHEN actual_time < schedule_time THEN 'Early' ELSE 'On Time' END AS status
  FROM flights WHERE actual_time IS NOT NULL)
SELECT * FROM b WHERE lower(rtrim(airline_id)) = 'al00' AND lower(rtrim(status)) = 'early'
