-- Herd overview: animals by farm and species, totals, latest quality per sensor type (reference for herd_summary).
WITH a AS (SELECT farm_id, json_extract_string(entity_metadata, '$.species') AS species
           FROM entities WHERE is_active AND entity_type = 'livestock'),
lq AS (SELECT t.entity_id, s.sensor_type_id,
              arg_max(t.data_quality_score, (t."timestamp", t.data_quality_score)) AS q
       FROM telemetry t JOIN sensors s ON t.sensor_id = s.id WHERE t.data_quality_score IS NOT NULL GROUP BY ALL)
SELECT 'farm_species' AS level, farm_id, species, CAST(NULL AS BIGINT) AS sensor_type_id, COUNT(*) AS animal_count,
       CAST(NULL AS BIGINT) AS farm_count, CAST(NULL AS BIGINT) AS species_count, CAST(NULL AS DOUBLE) AS avg_latest_quality
FROM a GROUP BY farm_id, species
UNION ALL SELECT 'total', NULL, NULL, NULL, COUNT(*), COUNT(DISTINCT farm_id), COUNT(DISTINCT species), NULL FROM a
UNION ALL SELECT 'sensor_type', NULL, NULL, sensor_type_id, NULL, NULL, NULL, AVG(q) FROM lq GROUP BY sensor_type_id
