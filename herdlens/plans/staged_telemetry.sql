-- Staged telemetry: good-quality rows since 2024-01-01 with parsed fields (reference for stage_telemetry).
SELECT "timestamp" AS "timestamp", sensor_id, entity_id,
  TRY_CAST(regexp_extract(location, '^POINT\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', 1) AS DOUBLE) AS longitude,
  TRY_CAST(regexp_extract(location, '^POINT\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', 2) AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(metrics, '$.heart_rate') AS DOUBLE) AS heart_rate,
  TRY_CAST(json_extract_string(metrics, '$.activity_level') AS DOUBLE) AS activity_level,
  TRY_CAST(json_extract_string(metrics, '$.rumination_time') AS DOUBLE) AS rumination_time,
  TRY_CAST(json_extract_string(metrics, '$.step_count') AS DOUBLE) AS step_count,
  TRY_CAST(json_extract_string(metrics, '$.lying_time') AS DOUBLE) AS lying_time,
  TRY_CAST(json_extract_string(metrics, '$.eating_time') AS DOUBLE) AS eating_time,
  temperature,
  TRY_CAST(json_extract_string(metrics, '$.humidity') AS DOUBLE) AS humidity,
  TRY_CAST(json_extract_string(metrics, '$.air_pressure') AS DOUBLE) AS air_pressure,
  battery_level, signal_strength,
  json_extract_string(metrics, '$.firmware_version') AS firmware_version,
  data_quality_score, is_anomaly,
  CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(timezone('UTC', "timestamp")) AS INTEGER) AS day_of_week,
  date_trunc('hour', timezone('UTC', "timestamp")) AS hour_bucket,
  date_trunc('day', timezone('UTC', "timestamp")) AS date_bucket,
  metrics AS raw_metrics, processing_flags
FROM telemetry
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND data_quality_score >= 0.8
