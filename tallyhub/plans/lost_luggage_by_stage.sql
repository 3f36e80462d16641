-- Checked bags missing a sorting or a loading record, by ticket, agent and flight.
WITH q AS (
  SELECT DISTINCT b.luggage_id, b.ticket_id, b.staff_id FROM bag_events b
  WHERE b.stage = 'checkin' AND b.op = 'I'
    AND (NOT EXISTS (SELECT 1 FROM bag_events x WHERE x.stage = 'sorting' AND x.luggage_id = b.luggage_id)
      OR NOT EXISTS (SELECT 1 FROM bag_events x WHERE x.stage = 'loading' AND x.luggage_id = b.luggage_id)))
SELECT q.ticket_id, q.staff_id, t.flight_id, s.first_name AS staff_first_name,
       s.last_name AS staff_last_name, s.contact_no AS staff_contact_no
FROM q JOIN tickets t ON t.ticket_id = q.ticket_id JOIN staff s ON s.staff_id = q.staff_id
