-- Distinct bag-handling records that pass every load rule.
SELECT * FROM (SELECT DISTINCT * FROM bag_events) r
WHERE stage IN ('checkin', 'sorting', 'loading', 'inbound', 'unclaimed') AND op = 'I'
  AND NOT (stage IN ('checkin', 'inbound', 'unclaimed') AND ticket_id IS NULL)
  AND NOT (stage IN ('checkin', 'sorting', 'loading') AND staff_id IS NULL)
  AND NOT (stage IN ('checkin', 'inbound') AND weight IS NULL)
  AND (ticket_id IS NULL OR ticket_id IN (SELECT ticket_id FROM tickets))
  AND (staff_id IS NULL OR staff_id IN (SELECT staff_id FROM staff))
