-- Lost bags per check-in agent, dense-ranked over all agents.
WITH lost AS (
  SELECT b.* FROM bag_events b WHERE b.stage = 'checkin' AND b.op = 'I'
    AND NOT EXISTS (SELECT 1 FROM bag_events l WHERE l.stage = 'loading' AND l.luggage_id = b.luggage_id)),
a AS (SELECT staff_id, COUNT(DISTINCT luggage_id) AS lost_bags FROM lost
      WHERE staff_id IS NOT NULL GROUP BY 1),
j AS (SELECT a.staff_id, s.first_name, s.last_name, a.lost_bags FROM a JOIN staff s ON s.staff_id = a.staff_id)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY lost_bags DESC) AS INTEGER) AS rank FROM j
