-- Daily vital summaries of livestock entities (reference for daily_vitals).
WITH r AS (
  SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date,
         TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS heart_rate,
         TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS activity_level,
         TRY_CAST(json_extract_string(t.metrics, '$.step_count') AS DOUBLE) AS step_count,
         TRY_CAST(json_extract_string(t.metrics, '$.lying_time') AS DOUBLE) AS lying_time,
         TRY_CAST(json_extract_string(t.metrics, '$.eating_time') AS DOUBLE) AS eating_time,
         TRY_CAST(json_extract_string(t.metrics, '$.rumination_time') AS DOUBLE) AS rumination_time,
         t.temperature, t.data_quality_score, t.signal_strength, t.battery_level, t.is_anomaly
  FROM telemetry t JOIN entities e ON t.entity_id = e.id
  WHERE e.entity_type = 'livestock')
SELECT entity_id, date,
       AVG(heart_rate) AS avg_heart_rate, MIN(heart_rate) AS min_heart_rate, MAX(heart_rate) AS max_heart_rate,
       STDDEV_SAMP(heart_rate) AS std_heart_rate,
       AVG(temperature) AS avg_temperature, MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       AVG(activity_level) AS avg_activity, AVG(data_quality_score) AS avg_quality, AVG(signal_strength) AS avg_signal,
       AVG(battery_level) AS avg_battery, MIN(battery_level) AS min_battery,
       SUM(step_count) AS total_steps, SUM(lying_time) AS total_lying_time, SUM(eating_time) AS total_eating_time,
       SUM(rumination_time) AS total_rumination,
       COUNT(*) AS reading_count, COUNT(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM r GROUP BY entity_id, date
