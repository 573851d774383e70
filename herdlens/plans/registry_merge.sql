-- The first scan's registry merged with the last scan by dataset id (reference for upsert_by_key).
WITH t0 AS (SELECT MIN(captured_at) AS a, MAX(captured_at) AS b FROM catalog_columns),
o AS (SELECT dataset_id, MIN(table_name) AS table_name, COUNT(DISTINCT column_name) AS column_count
      FROM catalog_columns WHERE captured_at = (SELECT a FROM t0) GROUP BY dataset_id),
n AS (SELECT dataset_id, MIN(table_name) AS table_name, COUNT(DISTINCT column_name) AS column_count
      FROM catalog_columns WHERE captured_at = (SELECT b FROM t0) GROUP BY dataset_id)
SELECT COALESCE(o.dataset_id, n.dataset_id) AS dataset_id, COALESCE(o.table_name, n.table_name) AS table_name,
       COALESCE(n.column_count, o.column_count) AS column_count,
       timezone('UTC', CASE WHEN o.dataset_id IS NOT NULL THEN (SELECT a FROM t0) ELSE (SELECT b FROM t0) END) AS first_seen,
       timezone('UTC', CASE WHEN n.dataset_id IS NOT NULL THEN (SELECT b FROM t0) ELSE (SELECT a FROM t0) END) AS updated_at,
       n.dataset_id IS NOT NULL AS in_latest
FROM o FULL OUTER JOIN n ON o.dataset_id = n.dataset_id
