-- Inbound bags from 2024-07-01 on, admitted until each ticket holds three.
WITH inb AS (SELECT * FROM bag_events WHERE stage = 'inbound'),
held AS (SELECT DISTINCT ticket_id, luggage_id FROM inb WHERE event_time < TIMESTAMP '2024-07-01 00:00:00'),
hc AS (SELECT ticket_id, COUNT(*) AS n FROM held GROUP BY 1),
batch AS (SELECT DISTINCT * FROM inb WHERE event_time >= TIMESTAMP '2024-07-01 00:00:00'),
firsts AS (SELECT ticket_id, luggage_id, MIN(event_time) AS ft FROM batch GROUP BY 1, 2),
fresh AS (
  SELECT f.* FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.ticket_id IS NOT DISTINCT FROM f.ticket_id
                           AND h.luggage_id IS NOT DISTINCT FROM f.luggage_id)),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticket_id ORDER BY ft, luggage_id) AS slot FROM fresh),
ok AS (
  SELECT r.ticket_id, r.luggage_id FROM ranked r
  LEFT JOIN hc ON hc.ticket_id IS NOT DISTINCT FROM r.ticket_id
  WHERE r.slot <= 3 - COALESCE(hc.n, 0))
SELECT b.luggage_id, b.ticket_id, b.event_time,
       (EXISTS (SELECT 1 FROM held h WHERE h.ticket_id IS NOT DISTINCT FROM b.ticket_id
                                      AND h.luggage_id IS NOT DISTINCT FROM b.luggage_id)
        OR EXISTS (SELECT 1 FROM ok o WHERE o.ticket_id IS NOT DISTINCT FROM b.ticket_id
                                        AND o.luggage_id IS NOT DISTINCT FROM b.luggage_id)) AS admitted
FROM batch b
