-- Bags checked in but never loaded, with passenger, flight, airline and check-in agent.
WITH lost AS (
  SELECT DISTINCT b.luggage_id, b.ticket_id, b.staff_id FROM bag_events b
  WHERE b.stage = 'checkin' AND b.op = 'I'
    AND NOT EXISTS (SELECT 1 FROM bag_events l WHERE l.stage = 'loading' AND l.luggage_id = b.luggage_id))
SELECT l.luggage_id, l.ticket_id, t.flight_id, f.airline_name, t.passenger_id,
       p.first_name AS passenger_first_name, p.contact_no AS passenger_contact_no,
       p.email AS passenger_email, l.staff_id, s.first_name AS staff_first_name,
       s.contact_no AS staff_contact_no, s.email AS staff_email
FROM lost l
JOIN tickets t ON t.ticket_id = l.ticket_id
JOIN passengers p ON p.passenger_id = t.passenger_id
JOIN flights f ON f.flight_id = t.flight_id
JOIN staff s ON s.staff_id = l.staff_id
