-- Reach of every dataset through lineage edges up to depth ten, least depth (reference for lineage_reach).
WITH RECURSIVE e AS (SELECT DISTINCT source_dataset_id AS src, target_dataset_id AS dst FROM lineage_edges
                     WHERE source_dataset_id <> target_dataset_id),
walk(root_id, dataset_id, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.root_id, e.dst, w.depth + 1 FROM walk w JOIN e ON w.dataset_id = e.src WHERE w.depth < 10),
best AS (SELECT root_id, dataset_id, CAST(MIN(depth) AS INTEGER) AS depth FROM walk WHERE root_id <> dataset_id GROUP BY ALL)
SELECT 'downstream' AS direction, root_id, dataset_id, depth FROM best
UNION ALL SELECT 'upstream', dataset_id, root_id, depth FROM best
