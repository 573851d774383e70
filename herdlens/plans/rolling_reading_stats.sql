-- Twelve-reading rolling statistics of livestock readings (reference for rolling_features).
WITH r AS (
  SELECT t.*, TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS hr,
         TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS act,
         TRY_CAST(json_extract_string(t.metrics, '$.step_count') AS DOUBLE) AS steps
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock')
SELECT entity_id, timezone('UTC', "timestamp") AS "timestamp", sensor_id,
       AVG(hr) OVER w AS hr_mean_12, STDDEV_SAMP(hr) OVER w AS hr_std_12, AVG(act) OVER w AS activity_mean_12,
       MAX(act) OVER w AS activity_max_12, AVG(temperature) OVER w AS temperature_mean_12, SUM(steps) OVER w AS steps_sum_12
FROM r
WINDOW w AS (PARTITION BY entity_id ORDER BY "timestamp" NULLS FIRST, sensor_id NULLS FIRST, metrics NULLS FIRST,
             location NULLS FIRST, temperature NULLS FIRST, battery_level NULLS FIRST, signal_strength NULLS FIRST,
             data_quality_score NULLS FIRST, is_anomaly NULLS FIRST, processing_flags NULLS FIRST
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
