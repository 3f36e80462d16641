-- Flights per runway and day with the share of capacity used.
WITH c AS (SELECT runway_no, schedule_date, COUNT(*) AS flights FROM flights GROUP BY 1, 2),
r AS (
  SELECT runway_no,
         CASE WHEN regexp_full_match(trim(capacity), '[0-9]+') THEN TRY_CAST(trim(capacity) AS INTEGER) END AS cap
  FROM runways)
SELECT c.runway_no, c.schedule_date, c.flights,
       CASE WHEN r.cap IS NOT NULL AND r.cap <> 0 THEN 100.0 * c.flights / r.cap END AS utilization
FROM c JOIN r ON r.runway_no = c.runway_no
