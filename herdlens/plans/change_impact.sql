-- Change impact of every catalogued dataset (reference for lineage_impact).
WITH RECURSIVE e AS (SELECT DISTINCT source_dataset_id AS src, target_dataset_id AS dst FROM lineage_edges
                     WHERE source_dataset_id <> target_dataset_id),
walk(root_id, dataset_id, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.root_id, e.dst, w.depth + 1 FROM walk w JOIN e ON w.dataset_id = e.src WHERE w.depth < 10),
down AS (SELECT root_id, dataset_id, MIN(depth) AS depth FROM walk WHERE root_id <> dataset_id GROUP BY ALL),
latest AS (SELECT DISTINCT dataset_id, table_name FROM catalog_columns WHERE captured_at = (SELECT MAX(captured_at) FROM catalog_columns)),
ds AS (SELECT dataset_id,
  CASE WHEN MIN(table_name) LIKE '%telemetry%' THEN 'source_table'
       WHEN MIN(table_name) LIKE '%health%' OR MIN(table_name) LIKE '%analytics%' THEN 'analytics_mart'
       WHEN contains(MIN(table_name), 'ml_') OR MIN(table_name) LIKE '%features%' THEN 'ml_feature_set'
       ELSE 'transformed_table' END AS t FROM latest GROUP BY dataset_id),
d AS (SELECT down.*, COALESCE(ds.t, 'unknown') AS t FROM down LEFT JOIN ds ON down.dataset_id = ds.dataset_id),
agg AS (SELECT root_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE t = 'analytics_mart') AS marts,
               COUNT(*) FILTER (WHERE t = 'ml_feature_set') AS feats,
               COUNT(*) FILTER (WHERE t IN ('analytics_mart', 'ml_feature_set') OR depth <= 2) AS crit FROM d GROUP BY root_id),
bd AS (SELECT root_id, map_from_entries(list((CAST(depth AS INTEGER), c) ORDER BY depth)) AS by_depth
       FROM (SELECT root_id, depth, COUNT(*) AS c FROM d GROUP BY ALL) GROUP BY root_id)
SELECT ds.dataset_id, COALESCE(total, 0) AS total_downstream, COALESCE(marts, 0) AS marts, COALESCE(feats, 0) AS feature_sets,
       COALESCE(crit, 0) AS critical, COALESCE(by_depth, MAP {}) AS by_depth, COALESCE(total, 0) > 10 AS high_impact,
       COALESCE(feats, 0) > 0 AS affects_ml, COALESCE(marts, 0) > 0 AS affects_reports
FROM ds LEFT JOIN agg ON ds.dataset_id = agg.root_id LEFT JOIN bd ON ds.dataset_id = bd.root_id
