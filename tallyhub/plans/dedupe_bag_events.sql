-- The bag feed with exact repeats removed.
SELECT DISTINCT * FROM bag_events
