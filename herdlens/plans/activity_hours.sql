-- Hourly activity of every livestock animal (reference for hourly_activity).
SELECT t.entity_id, e.farm_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, CAST(hour(timezone('UTC', t."timestamp")) AS INTEGER) AS hour,
       AVG(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE)) AS avg_activity,
       AVG(TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE)) AS avg_heart_rate,
       SUM(TRY_CAST(json_extract_string(t.metrics, '$.step_count') AS DOUBLE)) AS total_steps, COUNT(*) AS reading_count,
       AVG(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE)) > 7 AS is_feeding,
       AVG(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE)) < 2 AS is_resting
FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock' GROUP BY ALL
