-- Flights per runway over all dates.
SELECT f.runway_no, r.capacity, COUNT(*) AS total_flights
FROM flights f JOIN runways r ON r.runway_no = f.runway_no
GROUP BY 1, 2
