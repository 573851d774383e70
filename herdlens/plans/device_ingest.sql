-- Telemetry rows from device messages of registered devices (reference for telemetry_ingest).
WITH m AS (
  SELECT *, json_extract_string(value, '$.timestamp') AS ts_text, json_extract_string(value, '$.device_id') AS dev
  FROM messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (SELECT device_id, arg_min(id, (NOT COALESCE(is_active, false), id)) AS sensor_id,
             arg_min(entity_id, (NOT COALESCE(is_active, false), id)) AS entity_id FROM sensors GROUP BY device_id),
p AS (
  SELECT m.*, d.sensor_id, d.entity_id AS eid,
         TRY_CAST(json_extract_string(value, '$.longitude') AS DOUBLE) AS lon,
         TRY_CAST(json_extract_string(value, '$.latitude') AS DOUBLE) AS lat
  FROM m JOIN d ON m.dev = d.device_id
  WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)')
    AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL)
SELECT topic AS kafka_topic, kafka_partition, kafka_offset, timezone('UTC', CAST(ts_text AS TIMESTAMPTZ)) AS "timestamp",
       sensor_id, eid AS entity_id, CAST(json_extract(value, '$.metrics') AS VARCHAR) AS metrics,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 'POINT(' || CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR) || ')' END AS location,
       TRY_CAST(COALESCE(json_extract_string(value, '$.metrics.temperature'), json_extract_string(value, '$.temperature')) AS DOUBLE) AS temperature,
       TRY_CAST(COALESCE(json_extract_string(value, '$.metrics.battery_level'), json_extract_string(value, '$.battery_level')) AS DOUBLE) AS battery_level,
       TRY_CAST(COALESCE(json_extract_string(value, '$.metrics.signal_strength'), json_extract_string(value, '$.signal_strength')) AS DOUBLE) AS signal_strength,
       CASE WHEN json_extract_string(value, '$.data_quality_score') IS NULL THEN 1.0
            ELSE TRY_CAST(json_extract_string(value, '$.data_quality_score') AS DOUBLE) END AS data_quality_score,
       false AS is_anomaly
FROM p
