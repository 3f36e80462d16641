-- For bills of materials without a cycle; the report itself fails on one.
-- Current bill-of-materials edges below assembly 992, one row per path, with depth.
WITH RECURSIVE e AS (
  SELECT assembly_id, component_id, per_assembly_qty, end_date FROM bom_edges WHERE end_date IS NULL),
x AS (
  SELECT assembly_id, component_id, per_assembly_qty, end_date, 0 AS level FROM e WHERE assembly_id = 992
  UNION ALL
  SELECT e.assembly_id, e.component_id, e.per_assembly_qty, e.end_date, x.level + 1
  FROM e JOIN x ON e.assembly_id = x.component_id)
SELECT assembly_id, component_id, per_assembly_qty, end_date, CAST(level AS INTEGER) AS level FROM x
