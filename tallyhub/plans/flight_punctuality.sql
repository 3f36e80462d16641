-- Flights with a reported time labelled Early, On Time or Late.
SELECT flight_id, actual_time,
       CASE WHEN actual_time > schedule_time THEN 'Late'
            WHEN actual_time < schedule_time THEN 'Early' ELSE 'On Time' END AS status
FROM flights WHERE actual_time IS NOT NULL
