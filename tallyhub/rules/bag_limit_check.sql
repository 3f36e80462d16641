-- Tickets with more than three distinct checked bags.
SELECT ticket_id, COUNT(DISTINCT luggage_id) AS bags FROM bag_events
WHERE stage = 'checkin' AND op = 'I' AND ticket_id IS NOT NULL
GROUP BY ticket_id HAVING COUNT(DISTINCT luggage_id) > 3
