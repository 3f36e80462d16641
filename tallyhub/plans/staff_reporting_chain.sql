-- Every manager above each staff member, with the fewest levels between them.
WITH RECURSIVE e AS (
  SELECT DISTINCT staff_id AS a, manager_id AS c FROM staff
  WHERE staff_id IS NOT NULL AND manager_id IS NOT NULL),
n AS (SELECT COUNT(*) AS k FROM (SELECT a FROM e UNION SELECT c FROM e)),
p(a, c, d) AS (
  SELECT a, c, 1 FROM e
  UNION
  SELECT p.a, e.c, p.d + 1 FROM p JOIN e ON p.c = e.a WHERE p.d < (SELECT k FROM n))
SELECT a AS staff_id, c AS manager_id, CAST(MIN(d) AS INTEGER) AS level FROM p GROUP BY 1, 2
