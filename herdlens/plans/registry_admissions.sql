-- Animal and collar admissions into an empty registry (reference for insert_new_keys).
WITH a AS (SELECT id, ROW_NUMBER() OVER (PARTITION BY external_id, farm_id ORDER BY created_at ASC NULLS LAST, id) AS rn
           FROM entities WHERE entity_type = 'livestock'),
ok AS (SELECT id FROM a WHERE rn = 1),
c AS (SELECT id, device_id, entity_id IN (SELECT id FROM ok) AS has_parent FROM sensors WHERE sensor_type_id = 1),
cr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id, has_parent ORDER BY id) AS rn FROM c)
SELECT 'animal' AS kind, id AS record_id, rn = 1 AS accepted, CASE WHEN rn > 1 THEN 'duplicate_key' END AS reason FROM a
UNION ALL
SELECT 'collar', id, has_parent AND rn = 1,
       CASE WHEN NOT has_parent THEN 'unknown_parent' WHEN rn > 1 THEN 'duplicate_key' END FROM cr
