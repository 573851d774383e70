-- Window metrics for each run of ten readings of an animal's five-minute window (reference for stream_count_flush).
WITH m AS (
  SELECT *, json_extract_string(value, '$.timestamp') AS ts_text FROM messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, json_extract_string(value, '$.sensor_id') AS sensor_id,
         CAST(ts_text AS TIMESTAMPTZ) AS ts,
         json_extract_string(value, '$.entity_id') AS entity_id,
         TRY_CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract_string(value, '$.metrics.heart_rate') AS DOUBLE) AS heart_rate,
         TRY_CAST(json_extract_string(value, '$.metrics.activity_level') AS DOUBLE) AS activity_level,
         CASE WHEN json_extract_string(value, '$.metrics.step_count') IS NULL THEN 0
              ELSE CAST(TRY_CAST(json_extract_string(value, '$.metrics.step_count') AS DOUBLE) AS BIGINT) END AS step_count,
         COALESCE(TRY_CAST(json_extract_string(value, '$.data_quality_score') AS DOUBLE), 1.0) AS q
  FROM m
  WHERE regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)')
    AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL
    AND COALESCE(json_extract_string(value, '$.sensor_id'), '') <> ''
    AND COALESCE(json_extract_string(value, '$.entity_id'), '') <> ''),
a AS (
  SELECT *, epoch_us(ts) // 300000000 * 300000000 AS ws,
         MAX(ts) OVER (ORDER BY kafka_timestamp, topic, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM p),
k AS (
  SELECT *, (heart_rate NOT BETWEEN 40 AND 200) OR (activity_level NOT BETWEEN 0 AND 10)
            OR (temperature NOT BETWEEN 35 AND 42) OR (step_count NOT BETWEEN 0 AND 1000)
            OR (heart_rate > 120 AND activity_level < 2) AS bad
  FROM a WHERE w IS NULL OR ws + 300000000 > epoch_us(w) - 60000000),
g AS (SELECT *, CAST((ROW_NUMBER() OVER (PARTITION BY entity_id, ws ORDER BY ts, sensor_id, topic, kafka_partition, kafka_offset) - 1) // 10 AS INTEGER) AS gi FROM k)
SELECT entity_id, make_timestamp(ws) AS window_start, gi AS group_index,
       COUNT(*) AS reading_count, COALESCE(AVG(heart_rate), 0) AS avg_heart_rate,
       COALESCE(AVG(activity_level), 0) AS avg_activity, COALESCE(AVG(temperature), 0) AS avg_temperature,
       CAST(SUM(step_count) AS BIGINT) AS total_steps, AVG(q) AS avg_data_quality,
       COUNT(*) FILTER (WHERE COALESCE(bad, false)) AS anomaly_count
FROM g GROUP BY entity_id, ws, gi
