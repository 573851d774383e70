-- Datasets by type, edges by operation, totals and isolated datasets (reference for lineage_summary).
WITH latest AS (SELECT DISTINCT dataset_id, table_name FROM catalog_columns
                WHERE captured_at = (SELECT MAX(captured_at) FROM catalog_columns)),
ds AS (SELECT dataset_id,
  CASE WHEN MIN(table_name) LIKE '%telemetry%' THEN 'source_table'
       WHEN MIN(table_name) LIKE '%health%' OR MIN(table_name) LIKE '%analytics%' THEN 'analytics_mart'
       WHEN contains(MIN(table_name), 'ml_') OR MIN(table_name) LIKE '%features%' THEN 'ml_feature_set'
       ELSE 'transformed_table' END AS dataset_type FROM latest GROUP BY dataset_id)
SELECT 'dataset_type' AS kind, dataset_type AS item, COUNT(*) AS count FROM ds GROUP BY dataset_type
UNION ALL SELECT 'operation_type', operation_type, COUNT(*) FROM lineage_edges GROUP BY operation_type
UNION ALL SELECT 'total', 'datasets', COUNT(*) FROM ds
UNION ALL SELECT 'total', 'edges', COUNT(*) FROM lineage_edges
UNION ALL SELECT 'isolated', 'datasets', COUNT(*) FROM ds WHERE dataset_id NOT IN (
  SELECT source_dataset_id FROM lineage_edges UNION SELECT target_dataset_id FROM lineage_edges)
