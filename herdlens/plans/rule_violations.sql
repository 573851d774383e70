-- Out-of-range vitals and stress signs (reference for stream_rule_anomalies).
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
    AND COALESCE(json_extract_string(value, '$.entity_id'), '') <> '')
SELECT topic, kafka_partition, kafka_offset, entity_id, sensor_id, timezone('UTC', ts) AS "timestamp",
       'range_violation' AS anomaly_type, 'heart_rate' AS metric, heart_rate AS value, 'high' AS severity
FROM p WHERE heart_rate NOT BETWEEN 40 AND 200
UNION ALL SELECT topic, kafka_partition, kafka_offset, entity_id, sensor_id, timezone('UTC', ts), 'range_violation', 'activity_level', activity_level, 'high'
FROM p WHERE activity_level NOT BETWEEN 0 AND 10
UNION ALL SELECT topic, kafka_partition, kafka_offset, entity_id, sensor_id, timezone('UTC', ts), 'range_violation', 'temperature', temperature, 'high'
FROM p WHERE temperature NOT BETWEEN 35 AND 42
UNION ALL SELECT topic, kafka_partition, kafka_offset, entity_id, sensor_id, timezone('UTC', ts), 'range_violation', 'step_count', CAST(step_count AS DOUBLE), 'high'
FROM p WHERE step_count NOT BETWEEN 0 AND 1000
UNION ALL SELECT topic, kafka_partition, kafka_offset, entity_id, sensor_id, timezone('UTC', ts), 'stress_indicator', 'heart_rate', heart_rate, 'medium'
FROM p WHERE heart_rate > 120 AND activity_level < 2
