-- For bills of materials without a cycle; the report itself fails on one.
-- Leaf rows of the explosion of 992 whose product has the highest list price.
WITH RECURSIVE e AS (
  SELECT assembly_id, component_id, per_assembly_qty, end_date FROM bom_edges WHERE end_date IS NULL),
x AS (
  SELECT assembly_id, component_id, per_assembly_qty, end_date, 0 AS level FROM e WHERE assembly_id = 992
  UNION ALL
  SELECT e.assembly_id, e.component_id, e.per_assembly_qty, e.end_date, x.level + 1
  FROM e JOIN x ON e.assembly_id = x.component_id),
leaves AS (SELECT * FROM x WHERE NOT EXISTS (SELECT 1 FROM x y WHERE y.assembly_id = x.component_id)),
priced AS (
  SELECT l.*, p.name, p.list_price FROM leaves l JOIN products p ON p.product_id = l.component_id
  WHERE p.list_price IS NOT NULL)
SELECT assembly_id, component_id, name, per_assembly_qty, CAST(level AS INTEGER) AS level
FROM priced WHERE list_price = (SELECT MAX(list_price) FROM priced)
