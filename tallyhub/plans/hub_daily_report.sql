-- Flights, tickets and bags per day of the flight schedule.
WITH day AS (SELECT t.ticket_id, f.schedule_date FROM tickets t JOIN flights f ON f.flight_id = t.flight_id),
c AS (SELECT DISTINCT d.schedule_date, e.luggage_id FROM bag_events e JOIN day d ON d.ticket_id = e.ticket_id
      WHERE e.stage = 'checkin' AND e.op = 'I'),
i AS (SELECT DISTINCT d.schedule_date, e.luggage_id FROM bag_events e JOIN day d ON d.ticket_id = e.ticket_id
      WHERE e.stage = 'inbound'),
days AS (
  SELECT schedule_date, COUNT(*) FILTER (upper(rtrim(origin)) = 'JFK') AS departing,
         COUNT(*) FILTER (upper(rtrim(origin)) <> 'JFK') AS arriving,
         COUNT(*) FILTER (actual_time > schedule_time) AS late
  FROM flights GROUP BY 1)
SELECT days.*,
       (SELECT COUNT(*) FROM day WHERE day.schedule_date = days.schedule_date) AS tickets,
       (SELECT COUNT(*) FROM c WHERE c.schedule_date = days.schedule_date) AS checked_bags,
       (SELECT COUNT(*) FROM c WHERE c.schedule_date = days.schedule_date
        AND c.luggage_id NOT IN (SELECT luggage_id FROM bag_events WHERE stage = 'loading')) AS lost_bags,
       (SELECT COUNT(*) FROM i WHERE i.schedule_date = days.schedule_date) AS inbound_bags,
       (SELECT COUNT(*) FROM i WHERE i.schedule_date = days.schedule_date
        AND i.luggage_id IN (SELECT luggage_id FROM bag_events WHERE stage = 'unclaimed' AND op = 'I')) AS unclaimed_bags
FROM days
