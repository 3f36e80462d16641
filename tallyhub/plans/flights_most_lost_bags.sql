-- Flights in the top ten dense ranks by number of lost bags.
WITH lost AS (
  SELECT b.* FROM bag_events b WHERE b.stage = 'checkin' AND b.op = 'I'
    AND NOT EXISTS (SELECT 1 FROM bag_events l WHERE l.stage = 'loading' AND l.luggage_id = b.luggage_id)),
f AS (SELECT t.flight_id, COUNT(DISTINCT l.luggage_id) AS lost_bags
      FROM lost l JOIN tickets t ON t.ticket_id = l.ticket_id GROUP BY 1),
r AS (SELECT *, CAST(DENSE_RANK() OVER (ORDER BY lost_bags DESC) AS INTEGER) AS rank FROM f)
SELECT * FROM r WHERE rank <= 10
