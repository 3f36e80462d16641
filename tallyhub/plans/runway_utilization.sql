-- Whole-number utilization score per runway: (flights div capacity) * 100.
WITH c AS (SELECT runway_no, COUNT(*) AS n FROM flights GROUP BY 1),
r AS (
  SELECT runway_no,
         CASE WHEN regexp_full_match(trim(capacity), '[0-9]+') THEN TRY_CAST(trim(capacity) AS INTEGER) END AS cap
  FROM runways)
SELECT r.runway_no,
       CASE WHEN c.n IS NOT NULL AND r.cap IS NOT NULL AND r.cap <> 0
            THEN CAST((c.n // r.cap) * 100 AS DOUBLE) END AS utilization
FROM r LEFT JOIN c ON c.runway_no = r.runway_no
