-- For bills of materials without a cycle; the report itself fails on one.
-- Units of each component needed for one unit of assembly 992 (sum over paths of products).
WITH RECURSIVE e AS (
  SELECT assembly_id, component_id, per_assembly_qty FROM bom_edges WHERE end_date IS NULL),
x AS (
  SELECT component_id, CAST(per_assembly_qty AS DOUBLE) AS pq, 0 AS level FROM e WHERE assembly_id = 992
  UNION ALL
  SELECT e.component_id, x.pq * CAST(e.per_assembly_qty AS DOUBLE), x.level + 1
  FROM e JOIN x ON e.assembly_id = x.component_id)
SELECT component_id, SUM(pq) AS total_qty FROM x GROUP BY component_id
