-- Every flight marked Departing (origin JFK, case and trailing blanks ignored) or Arriving.
SELECT flight_id, flight_no, airline_id, runway_no, origin, destination, schedule_date, schedule_time,
       CASE WHEN lower(rtrim(origin)) = 'jfk' THEN 'Departing' ELSE 'Arriving' END AS type
FROM flights
