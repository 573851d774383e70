-- Rows the first incremental sync appends to an empty warehouse table (reference for warehouse_sync).
WITH s AS (
  SELECT t.*, e.farm_id, TRY_CAST(json_extract_string(t.processing_flags, '$.ingested_at') AS TIMESTAMPTZ) AS arr
  FROM telemetry t JOIN entities e ON t.entity_id = e.id
  WHERE t.data_quality_score >= 0.7 AND t."timestamp" >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
    AND t."timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY "timestamp", sensor_id ORDER BY arr ASC NULLS LAST, metrics ASC,
                 processing_flags NULLS FIRST, location NULLS FIRST, temperature NULLS FIRST, battery_level NULLS FIRST,
                 signal_strength NULLS FIRST, data_quality_score NULLS FIRST, is_anomaly NULLS FIRST, entity_id NULLS FIRST) AS rn FROM s)
SELECT timezone('UTC', "timestamp") AS "timestamp", sensor_id, entity_id, farm_id, metrics, location, temperature, battery_level,
       signal_strength, data_quality_score, is_anomaly, processing_flags, TIMESTAMP '2024-04-01 00:00:00' AS ingestion_timestamp
FROM r WHERE rn = 1
