-- Unclaimed-bag changes with inserts refused.
SELECT luggage_id, op, event_time, COALESCE(op = 'I', false) AS rejected
FROM bag_events WHERE stage = 'unclaimed'
