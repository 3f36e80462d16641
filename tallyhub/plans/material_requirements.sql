-- For bills of materials without a cycle; the report itself fails on one.
-- Bought parts needed for one unit of each ordered product, times the units ordered per month.
WITH RECURSIVE e AS (
  SELECT assembly_id, component_id, CAST(per_assembly_qty AS DOUBLE) AS qty
  FROM bom_edges WHERE end_date IS NULL AND assembly_id IS NOT NULL),
l AS (
  SELECT h.order_date, d.product_id, d.order_qty
  FROM (SELECT DISTINCT * FROM order_details) d JOIN order_headers h USING (sales_order_id)
  WHERE d.order_qty > 0),
x AS (
  SELECT product_id, product_id AS component_id, CAST(1 AS DOUBLE) AS units FROM (SELECT DISTINCT product_id FROM l)
  UNION ALL
  SELECT x.product_id, e.component_id, x.units * e.qty FROM x JOIN e ON e.assembly_id = x.component_id),
unit AS (
  SELECT product_id, component_id, SUM(units) AS units FROM x
  WHERE component_id NOT IN (SELECT assembly_id FROM e) GROUP BY ALL)
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, component_id,
       SUM(order_qty * units) AS needed_qty
FROM l JOIN unit USING (product_id) GROUP BY ALL
