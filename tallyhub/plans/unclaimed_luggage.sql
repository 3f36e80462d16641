-- Unclaimed arriving bags with the inbound ticket owner's contact details and address.
WITH u AS (SELECT DISTINCT luggage_id FROM bag_events WHERE stage = 'unclaimed' AND op = 'I'),
i AS (SELECT DISTINCT b.luggage_id, b.ticket_id FROM bag_events b
      WHERE b.stage = 'inbound' AND b.luggage_id IN (SELECT luggage_id FROM u))
SELECT i.luggage_id, t.flight_id, i.ticket_id, p.first_name, p.last_name, p.contact_no, p.email,
       p.address.apt AS apt, p.address.street AS street, p.address.city AS city, p.address.state AS state
FROM i JOIN tickets t ON t.ticket_id = i.ticket_id
JOIN passengers p ON p.passenger_id = t.passenger_id
WHERE p.address IS NOT NULL
