-- Checked bags and their total weight per flight.
WITH r AS (
  SELECT DISTINCT t.flight_id, b.luggage_id, b.weight
  FROM (SELECT DISTINCT * FROM bag_events WHERE stage = 'checkin' AND op = 'I') b
  JOIN tickets t ON t.ticket_id = b.ticket_id)
SELECT flight_id, COUNT(DISTINCT luggage_id) AS bags, CAST(SUM(weight) AS DECIMAL(18, 2)) AS total_weight
FROM r GROUP BY flight_id
