-- Row counts of the three batch outputs for March 4-31 2024 (reference for batch_processing_run).
WITH r AS (SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date,
                  TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS act
           FROM telemetry t JOIN entities e ON t.entity_id = e.id
           WHERE e.entity_type = 'livestock' AND t."timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
             AND t."timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00')
SELECT 'livestock_health' AS dataset, (SELECT COUNT(*) FROM (SELECT DISTINCT entity_id, date FROM r)) AS row_count, 'success' AS status
UNION ALL SELECT 'behavior_patterns', (SELECT COUNT(*) FROM (SELECT DISTINCT entity_id, date FROM r WHERE act IS NOT NULL)), 'success'
UNION ALL SELECT 'ml_features', (SELECT COUNT(*) FROM r), 'success'
