-- Entities after moving animals with an open critical alert to monitoring (reference for patch_entities).
WITH p AS (SELECT DISTINCT entity_id AS id FROM health_alerts WHERE severity = 'critical' AND status = 'open')
SELECT e.id, e.name, e.description, TRY_CAST(json_extract_string(e.entity_metadata, '$.weight_kg') AS DOUBLE) AS weight_kg,
       CASE WHEN p.id IS NOT NULL THEN 'monitoring' ELSE json_extract_string(e.entity_metadata, '$.health_status') END AS health_status,
       e.is_active,
       CASE WHEN p.id IS NOT NULL THEN TIMESTAMP '2024-04-01 00:00:00' ELSE timezone('UTC', e.updated_at) END AS updated_at,
       p.id IS NOT NULL AS patched
FROM entities e LEFT JOIN p ON e.id = p.id
