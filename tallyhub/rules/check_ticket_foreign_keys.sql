-- Tickets with the names of foreign keys that match no parent row.
SELECT t.ticket_id,
       list_filter([
         CASE WHEN t.flight_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = t.flight_id) THEN 'flight_id' END,
         CASE WHEN t.passenger_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = t.passenger_id) THEN 'passenger_id' END],
         lambda x: x IS NOT NULL) AS violations
FROM tickets t
