-- Unclaimed-bag changes with delete requests refused.
SELECT luggage_id, op, event_time, COALESCE(op = 'D', false) AS rejected
FROM bag_events WHERE stage = 'unclaimed'
