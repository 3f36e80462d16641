-- Flights with a status report, with airline and punctuality.
SELECT flight_id, airline_id, airline_name, origin, destination, schedule_time, actual_time,
       CASE WHEN actual_time > schedule_time THEN 'Late'
            WHEN actual_time < schedule_time THEN 'Early' ELSE 'On Time' END AS status
FROM flights WHERE actual_time IS NOT NULL
