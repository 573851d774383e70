-- Typed readings of every parsable message of both topics (reference for stream_parse).
WITH m AS (
  SELECT *, json_extract_string(value, '$.timestamp') AS ts_text FROM messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', CAST(ts_text AS TIMESTAMPTZ)) AS "timestamp",
  json_extract_string(value, '$.sensor_id') AS sensor_id, json_extract_string(value, '$.entity_id') AS entity_id,
  COALESCE(json_extract_string(value, '$.farm_id'), '') AS farm_id,
  TRY_CAST(json_extract_string(value, '$.latitude') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(value, '$.longitude') AS DOUBLE) AS longitude,
  TRY_CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS temperature,
  TRY_CAST(json_extract_string(value, '$.metrics.heart_rate') AS DOUBLE) AS heart_rate,
  TRY_CAST(json_extract_string(value, '$.metrics.activity_level') AS DOUBLE) AS activity_level,
  CASE WHEN json_extract_string(value, '$.metrics.step_count') IS NULL THEN 0
       ELSE CAST(TRY_CAST(json_extract_string(value, '$.metrics.step_count') AS DOUBLE) AS BIGINT) END AS step_count,
  CASE WHEN json_extract_string(value, '$.metrics.rumination_time') IS NULL THEN 0
       ELSE CAST(TRY_CAST(json_extract_string(value, '$.metrics.rumination_time') AS DOUBLE) AS BIGINT) END AS rumination_time,
  TRY_CAST(json_extract_string(value, '$.battery_level') AS DOUBLE) AS battery_level,
  TRY_CAST(json_extract_string(value, '$.signal_strength') AS DOUBLE) AS signal_strength,
  CASE WHEN json_extract_string(value, '$.data_quality_score') IS NULL THEN 1.0
       ELSE TRY_CAST(json_extract_string(value, '$.data_quality_score') AS DOUBLE) END AS data_quality_score
FROM m
WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)')
  AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
  AND COALESCE(json_extract_string(value, '$.sensor_id'), '') <> ''
  AND COALESCE(json_extract_string(value, '$.entity_id'), '') <> ''
