-- Dataset registry from the latest catalog scan (reference for catalog_discovery).
WITH latest AS (SELECT DISTINCT * FROM catalog_columns WHERE captured_at = (SELECT MAX(captured_at) FROM catalog_columns))
SELECT dataset_id, MIN(table_schema) AS table_schema, MIN(table_name) AS table_name,
  CASE WHEN MIN(table_name) LIKE '%telemetry%' THEN 'source_table'
       WHEN MIN(table_name) LIKE '%health%' OR MIN(table_name) LIKE '%analytics%' THEN 'analytics_mart'
       WHEN contains(MIN(table_name), 'ml_') OR MIN(table_name) LIKE '%features%' THEN 'ml_feature_set'
       ELSE 'transformed_table' END AS dataset_type,
  CAST(COUNT(*) AS INTEGER) AS column_count,
  list({'column_name': column_name, 'data_type': data_type, 'is_nullable': is_nullable}
       ORDER BY ordinal_position, column_name, data_type, is_nullable) AS schema
FROM latest GROUP BY dataset_id
