-- Every (assembly, component) containment pair with the fewest levels between them.
WITH RECURSIVE e AS (
  SELECT DISTINCT assembly_id AS a, component_id AS c FROM bom_edges
  WHERE end_date IS NULL AND assembly_id IS NOT NULL AND component_id IS NOT NULL),
n AS (SELECT COUNT(*) AS k FROM (SELECT a FROM e UNION SELECT c FROM e)),
p(a, c, d) AS (
  SELECT a, c, 1 FROM e
  UNION
  SELECT p.a, e.c, p.d + 1 FROM p JOIN e ON p.c = e.a WHERE p.d < (SELECT k FROM n))
SELECT a AS assembly_id, c AS component_id, CAST(MIN(d) AS INTEGER) AS depth FROM p GROUP BY 1, 2
