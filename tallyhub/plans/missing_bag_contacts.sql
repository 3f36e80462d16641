-- Passengers with bags that were never sorted, or sorted but never loaded.
WITH owned AS (
  SELECT DISTINCT t.passenger_id, e.luggage_id
  FROM bag_events e JOIN tickets t ON t.ticket_id = e.ticket_id
  WHERE e.stage = 'checkin' AND e.op = 'I'),
m AS (
  SELECT passenger_id,
         COUNT(*) FILTER (luggage_id NOT IN (SELECT luggage_id FROM bag_events WHERE stage = 'sorting')) AS not_sorted,
         COUNT(*) FILTER (luggage_id IN (SELECT luggage_id FROM bag_events WHERE stage = 'sorting')
                          AND luggage_id NOT IN (SELECT luggage_id FROM bag_events WHERE stage = 'loading')) AS not_loaded
  FROM owned GROUP BY 1)
SELECT p.passenger_id, p.first_name, p.last_name, p.contact_no, p.address.apt AS apt, p.address.street AS street,
       p.address.city AS city, p.address.state AS state, p.address.zip_code AS zip_code, p.address.country AS country,
       m.not_sorted, m.not_loaded
FROM m JOIN passengers p ON p.passenger_id = m.passenger_id
WHERE m.not_sorted > 0 OR m.not_loaded > 0
