-- Column changes between the first and last catalog scans (reference for schema_drift).
WITH bounds AS (SELECT MIN(captured_at) AS t0, MAX(captured_at) AS t1 FROM catalog_columns),
o AS (SELECT dataset_id, column_name, arg_min(data_type, ordinal_position) AS ty, arg_min(is_nullable, ordinal_position) AS nu
      FROM (SELECT DISTINCT * FROM catalog_columns WHERE captured_at = (SELECT t0 FROM bounds)) GROUP BY ALL),
n AS (SELECT dataset_id, column_name, arg_min(data_type, ordinal_position) AS ty, arg_min(is_nullable, ordinal_position) AS nu
      FROM (SELECT DISTINCT * FROM catalog_columns WHERE captured_at = (SELECT t1 FROM bounds)) GROUP BY ALL),
ds AS (SELECT DISTINCT dataset_id FROM o INTERSECT SELECT DISTINCT dataset_id FROM n),
j AS (SELECT COALESCE(o.dataset_id, n.dataset_id) AS dataset_id, COALESCE(o.column_name, n.column_name) AS col,
             o.column_name IS NULL AS added, n.column_name IS NULL AS removed,
             o.column_name IS NOT NULL AND n.column_name IS NOT NULL AND o.ty IS DISTINCT FROM n.ty AS retyped,
             o.column_name IS NOT NULL AND n.column_name IS NOT NULL AND (o.ty IS DISTINCT FROM n.ty OR o.nu IS DISTINCT FROM n.nu) AS modified
      FROM o FULL OUTER JOIN n ON o.dataset_id = n.dataset_id AND o.column_name = n.column_name)
SELECT dataset_id,
  list_sort(COALESCE(list(col) FILTER (WHERE added), [])) AS added,
  list_sort(COALESCE(list(col) FILTER (WHERE removed), [])) AS removed,
  list_sort(COALESCE(list(col) FILTER (WHERE modified), [])) AS modified,
  list_sort(COALESCE(list(col) FILTER (WHERE retyped), [])) AS retyped,
  CAST(3 * COUNT(*) FILTER (WHERE removed) + 2 * COUNT(*) FILTER (WHERE retyped) + COUNT(*) FILTER (WHERE modified) AS INTEGER) AS impact
FROM j WHERE dataset_id IN (SELECT dataset_id FROM ds) GROUP BY dataset_id
