-- One alert record per stream anomaly with a stable hash id (reference for stream_alerts).
WITH m AS (
  SELECT *, json_extract_string(value, '$.timestamp') AS ts_text FROM messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (
  SELECT topic, kafka_partition, kafka_offset, CAST(ts_text AS TIMESTAMPTZ) AS ts,
         json_extract_string(value, '$.sensor_id') AS sensor_id, json_extract_string(value, '$.entity_id') AS entity_id,
         COALESCE(json_extract_string(value, '$.farm_id'), '') AS farm_id,
         TRY_CAST(json_extract_string(value, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(value, '$.longitude') AS DOUBLE) AS longitude,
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
rules AS (
  SELECT *, 'range_violation' AS anomaly_type, 'heart_rate' AS metric, 'high' AS severity FROM p WHERE heart_rate NOT BETWEEN 40 AND 200
  UNION ALL SELECT *, 'range_violation', 'activity_level', 'high' FROM p WHERE activity_level NOT BETWEEN 0 AND 10
  UNION ALL SELECT *, 'range_violation', 'temperature', 'high' FROM p WHERE temperature NOT BETWEEN 35 AND 42
  UNION ALL SELECT *, 'range_violation', 'step_count', 'high' FROM p WHERE step_count NOT BETWEEN 0 AND 1000
  UNION ALL SELECT *, 'stress_indicator', 'heart_rate', 'medium' FROM p WHERE heart_rate > 120 AND activity_level < 2),
l AS (
  SELECT *, 'heart_rate' AS metric, heart_rate AS v, 3.0 AS lim FROM p WHERE heart_rate IS NOT NULL
  UNION ALL SELECT *, 'step_count', CAST(step_count AS DOUBLE), 3.0 FROM p WHERE step_count IS NOT NULL
  UNION ALL SELECT *, 'activity_level', activity_level, 2.5 FROM p WHERE activity_level IS NOT NULL
  UNION ALL SELECT *, 'temperature', temperature, 2.0 FROM p WHERE temperature IS NOT NULL),
zs AS (
  SELECT *, COUNT(v) OVER w AS n, AVG(v) OVER w AS mu, STDDEV_SAMP(v) OVER w AS sd FROM l
  WINDOW w AS (PARTITION BY entity_id, metric ORDER BY ts, sensor_id, topic, kafka_partition, kafka_offset
               ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)),
z AS (SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, farm_id, latitude, longitude,
             'statistical_outlier' AS anomaly_type, metric, CASE WHEN abs((v - mu) / sd) >= 4 THEN 'high' ELSE 'medium' END AS severity
      FROM zs WHERE n >= 10 AND sd > 0 AND abs((v - mu) / sd) > lim),
ia AS (
  SELECT *, COUNT(activity_level) OVER w AS n, MAX(activity_level) OVER w AS mx FROM p WHERE activity_level IS NOT NULL
  WINDOW w AS (PARTITION BY entity_id ORDER BY ts, sensor_id, topic, kafka_partition, kafka_offset ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
idle AS (SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, farm_id, latitude, longitude,
                'prolonged_inactivity' AS anomaly_type, 'activity_level' AS metric, 'high' AS severity FROM ia WHERE n = 5 AND mx < 1),
a AS (
  SELECT topic, kafka_partition, kafka_offset, ts, sensor_id, entity_id, farm_id, latitude, longitude, anomaly_type, metric, severity FROM rules
  UNION ALL SELECT * FROM z UNION ALL SELECT * FROM idle)
SELECT topic, kafka_partition, kafka_offset,
       sha256(concat_ws(chr(1), COALESCE(entity_id, chr(0)), COALESCE(sensor_id, chr(0)),
                        strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%fZ'), anomaly_type, metric)) AS alert_id,
       entity_id, farm_id, anomaly_type AS alert_type, metric, severity, timezone('UTC', ts) AS "timestamp",
       list_aggregate(list_transform(string_split(replace(anomaly_type, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])),
                      'string_agg', ' ') || ' on ' || replace(metric, '_', ' ') AS message,
       {'sensor_id': sensor_id, 'latitude': latitude, 'longitude': longitude} AS details
FROM a
