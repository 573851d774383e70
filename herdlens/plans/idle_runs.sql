-- Prolonged inactivity over the last five activity values (reference for stream_inactivity).
WITH m AS (
  SELECT *, json_extract_string(value, '$.timestamp') AS ts_text FROM messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (
  SELECT topic, kafka_partition, kafka_offset, CAST(ts_text AS TIMESTAMPTZ) AS ts,
         json_extract_string(value, '$.sensor_id') AS sensor_id, json_extract_string(value, '$.entity_id') AS entity_id,
         TRY_CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract_string(value, '$.metrics.heart_rate') AS DOUBLE) AS heart_rate,
         TRY_CAST(json_extract_string(value, '$.metrics.activity_level') AS DOUBLE) AS activity_level,
         CASE WHEN json_extract_string(value, '$.metrics.step_count') IS NULL THEN 0
              ELSE CAST(TRY_CAST(json_extract_string(value, '$.metrics.step_count') AS DOUBLE) AS BIGINT) END AS step_count
  FROM m
  WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)')
    AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
    AND COALESCE(json_extract_string(value, '$.sensor_id'), '') <> ''
    AND COALESCE(json_extract_string(value, '$.entity_id'), '') <> ''),
a AS (
  SELECT *, COUNT(activity_level) OVER w AS n, MAX(activity_level) OVER w AS mx FROM p WHERE activity_level IS NOT NULL
  WINDOW w AS (PARTITION BY entity_id ORDER BY ts, sensor_id, topic, kafka_partition, kafka_offset
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT topic, kafka_partition, kafka_offset, entity_id, timezone('UTC', ts) AS "timestamp", activity_level,
       'prolonged_inactivity' AS anomaly_type, 'high' AS severity
FROM a WHERE n = 5 AND mx < 1
