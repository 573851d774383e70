-- Readings far from the entity's previous fifty values of a metric (reference for stream_zscore_anomalies).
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
l AS (
  SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, 'heart_rate' AS metric, heart_rate AS v, 3.0 AS lim FROM p WHERE heart_rate IS NOT NULL
  UNION ALL SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, 'step_count', CAST(step_count AS DOUBLE), 3.0 FROM p WHERE step_count IS NOT NULL
  UNION ALL SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, 'activity_level', activity_level, 2.5 FROM p WHERE activity_level IS NOT NULL
  UNION ALL SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, 'temperature', temperature, 2.0 FROM p WHERE temperature IS NOT NULL),
s AS (
  SELECT *, COUNT(v) OVER w AS n, AVG(v) OVER w AS mu, STDDEV_SAMP(v) OVER w AS sd FROM l
  WINDOW w AS (PARTITION BY entity_id, metric ORDER BY ts, sensor_id, topic, kafka_partition, kafka_offset
               ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
SELECT topic, kafka_partition, kafka_offset, entity_id, timezone('UTC', ts) AS "timestamp", metric, v AS value,
       (v - mu) / sd AS z, 'statistical_outlier' AS anomaly_type,
       CASE WHEN abs((v - mu) / sd) >= 4 THEN 'high' ELSE 'medium' END AS severity
FROM s WHERE n >= 10 AND sd > 0 AND abs((v - mu) / sd) > lim
