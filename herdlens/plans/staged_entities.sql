-- Staged active entities with metadata attributes (reference for stage_entities).
WITH e AS (SELECT *, CASE WHEN json_valid(entity_metadata) AND json_type(entity_metadata) = 'OBJECT' THEN entity_metadata END AS m
           FROM entities WHERE is_active)
SELECT id, external_id, entity_type, entity_subtype, name, farm_id,
  CASE WHEN entity_type = 'livestock' THEN json_extract_string(m, '$.species') END AS species,
  CASE WHEN entity_type = 'livestock' THEN json_extract_string(m, '$.breed') END AS breed,
  CASE WHEN entity_type = 'livestock' THEN json_extract_string(m, '$.gender') END AS gender,
  CASE WHEN entity_type = 'livestock' THEN TRY_CAST(json_extract_string(m, '$.age_months') AS DOUBLE) END AS age_months,
  CASE WHEN entity_type = 'livestock' THEN TRY_CAST(json_extract_string(m, '$.weight_kg') AS DOUBLE) END AS weight_kg,
  CASE WHEN entity_type = 'livestock' THEN json_extract_string(m, '$.health_status') END AS health_status,
  CASE WHEN entity_type = 'livestock' THEN TRY_CAST(json_extract_string(m, '$.birth_date') AS DATE) END AS birth_date,
  CASE WHEN entity_type = 'livestock' THEN CAST(DATE '2024-04-01' - TRY_CAST(json_extract_string(m, '$.birth_date') AS DATE) AS INTEGER) END AS age_days,
  CASE WHEN entity_type = 'aquaculture' THEN json_extract_string(m, '$.tank_id') END AS tank_id,
  CASE WHEN entity_type = 'aquaculture' THEN json_extract_string(m, '$.water_type') END AS water_type,
  CASE WHEN entity_type = 'aquaculture' THEN TRY_CAST(json_extract_string(m, '$.stocking_density') AS DOUBLE) END AS stocking_density,
  location, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM e
