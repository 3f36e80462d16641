-- Ticketed passengers per flight with checked bags; phone numbers show their last four digits.
SELECT f.flight_id, f.flight_no, f.schedule_date, t.ticket_id, p.passenger_id, p.first_name, p.last_name, t.class,
       repeat('*', greatest(length(CAST(p.contact_no AS VARCHAR)) - 4, 0)) || right(CAST(p.contact_no AS VARCHAR), 4) AS contact_masked,
       (SELECT COUNT(DISTINCT e.luggage_id) FROM bag_events e
        WHERE e.ticket_id = t.ticket_id AND e.stage = 'checkin' AND e.op = 'I') AS bags
FROM tickets t JOIN flights f ON f.flight_id = t.flight_id JOIN passengers p ON p.passenger_id = t.passenger_id
