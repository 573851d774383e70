-- Newest thousand readings of each livestock animal in March 2024 (reference for latest_readings).
SELECT * FROM (
  SELECT t.entity_id, CAST(ROW_NUMBER() OVER (PARTITION BY t.entity_id ORDER BY t."timestamp" DESC, t.sensor_id ASC NULLS LAST,
                 t.metrics ASC NULLS LAST, t.processing_flags ASC NULLS LAST,
                 t.temperature ASC NULLS LAST, t.data_quality_score ASC NULLS LAST) AS INTEGER) AS rank,
         timezone('UTC', t."timestamp") AS "timestamp", t.sensor_id, t.metrics, t.temperature, t.data_quality_score
  FROM telemetry t WHERE t.entity_id IN (SELECT id FROM entities WHERE entity_type = 'livestock')
    AND t."timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND t."timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00')
WHERE rank <= 1000
