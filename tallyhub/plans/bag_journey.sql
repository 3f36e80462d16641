-- One row per outbound bag with the first time it reached each stage.
WITH j AS (
  SELECT luggage_id,
         MIN(event_time) FILTER (WHERE stage = 'checkin') AS checked_at,
         MIN(event_time) FILTER (WHERE stage = 'sorting') AS sorted_at,
         MIN(event_time) FILTER (WHERE stage = 'loading') AS loaded_at
  FROM bag_events WHERE stage IN ('checkin', 'sorting', 'loading') GROUP BY luggage_id)
SELECT *, CAST((checked_at IS NOT NULL)::INTEGER + (sorted_at IS NOT NULL)::INTEGER
               + (loaded_at IS NOT NULL)::INTEGER AS INTEGER) AS stages
FROM j
