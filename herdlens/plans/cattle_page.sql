-- First page of active cattle of the farm with the most livestock (reference for list_entities).
WITH farm AS (SELECT farm_id FROM entities WHERE entity_type = 'livestock' GROUP BY farm_id
              ORDER BY COUNT(*) DESC, farm_id LIMIT 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS rank, id, external_id, name,
       json_extract_string(entity_metadata, '$.health_status') AS health_status
FROM entities WHERE farm_id = (SELECT farm_id FROM farm) AND entity_type = 'livestock' AND is_active
  AND json_extract_string(entity_metadata, '$.species') = 'cattle'
ORDER BY id LIMIT 100
