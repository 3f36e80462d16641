-- Every check-in record with the names of its missing required values.
SELECT luggage_id, event_time,
       list_filter([
         CASE WHEN event_time IS NULL THEN 'event_time' END,
         CASE WHEN staff_id IS NULL THEN 'staff_id' END,
         CASE WHEN ticket_id IS NULL THEN 'ticket_id' END,
         CASE WHEN weight IS NULL THEN 'weight' END], lambda x: x IS NOT NULL) AS violations
FROM bag_events WHERE stage = 'checkin'
