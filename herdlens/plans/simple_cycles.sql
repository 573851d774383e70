-- Simple cycles of the lineage graph up to ten edges, each from its smallest id (reference for lineage_cycles).
WITH RECURSIVE e AS (SELECT DISTINCT source_dataset_id AS src, target_dataset_id AS dst FROM lineage_edges),
paths(start, last, nodes) AS (
  SELECT src, dst, [src, dst] FROM e WHERE dst > src
  UNION ALL
  SELECT p.start, e.dst, list_append(p.nodes, e.dst) FROM paths p JOIN e ON p.last = e.src
  WHERE e.dst > p.start AND NOT list_contains(p.nodes, e.dst) AND len(p.nodes) < 10)
SELECT [src] AS nodes, 1 AS length FROM e WHERE src = dst
UNION ALL
SELECT p.nodes, CAST(len(p.nodes) AS INTEGER) FROM paths p JOIN e ON p.last = e.src AND e.dst = p.start
