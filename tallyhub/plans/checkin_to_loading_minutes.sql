-- Average minutes from first check-in to first loading per airline.
WITH b AS (
  SELECT luggage_id,
         MIN(event_time) FILTER (WHERE stage = 'checkin' AND op = 'I') AS c,
         MIN(event_time) FILTER (WHERE stage = 'loading') AS l,
         MIN(ticket_id) FILTER (WHERE stage = 'checkin' AND op = 'I') AS t1,
         MAX(ticket_id) FILTER (WHERE stage = 'checkin' AND op = 'I') AS t2
  FROM bag_events GROUP BY luggage_id)
SELECT f.airline_id, COUNT(*) AS bags,
       AVG(epoch_us(b.l) - epoch_us(b.c)) / 60000000.0 AS avg_minutes
FROM b JOIN tickets t ON t.ticket_id = b.t1 JOIN flights f ON f.flight_id = t.flight_id
WHERE b.c IS NOT NULL AND b.l IS NOT NULL AND b.t1 = b.t2
GROUP BY f.airline_id
