-- Check-in records from 2024-07-01 on with their key violations.
WITH ci AS (SELECT * FROM bag_events WHERE stage = 'checkin'),
b AS (SELECT luggage_id, event_time FROM ci WHERE event_time >= TIMESTAMP '2024-07-01 00:00:00'),
s AS (SELECT DISTINCT luggage_id FROM ci
      WHERE event_time < TIMESTAMP '2024-07-01 00:00:00' AND luggage_id IS NOT NULL),
c AS (SELECT luggage_id, COUNT(*) AS n FROM b GROUP BY 1)
SELECT b.luggage_id, b.event_time,
       list_filter([
         CASE WHEN s.luggage_id IS NOT NULL THEN 'already_stored' END,
         CASE WHEN b.luggage_id IS NULL THEN 'null_key' END,
         CASE WHEN b.luggage_id IS NOT NULL AND c.n > 1 THEN 'repeated_in_batch' END], lambda x: x IS NOT NULL) AS violations
FROM b LEFT JOIN c ON c.luggage_id = b.luggage_id LEFT JOIN s ON s.luggage_id = b.luggage_id
