-- Twelve-reading rolling statistics and four-reading lags of livestock readings (reference for lag_features).
WITH r AS (
  SELECT t.*, TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS hr,
         TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS act
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock'),
w AS (
  SELECT *, AVG(hr) OVER r12 AS hr_mean_12, STDDEV_SAMP(hr) OVER r12 AS hr_std_12, AVG(act) OVER r12 AS activity_mean_12,
         LAG(hr, 4) OVER o AS hr_lag_4, LAG(act, 4) OVER o AS activity_lag_4, LAG(temperature, 4) OVER o AS temperature_lag_4
  FROM r
  WINDOW o AS (PARTITION BY entity_id ORDER BY "timestamp" NULLS FIRST, sensor_id NULLS FIRST, metrics NULLS FIRST,
               location NULLS FIRST, temperature NULLS FIRST, battery_level NULLS FIRST, signal_strength NULLS FIRST,
               data_quality_score NULLS FIRST, is_anomaly NULLS FIRST, processing_flags NULLS FIRST),
         r12 AS (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT entity_id, timezone('UTC', "timestamp") AS "timestamp", sensor_id, hr_lag_4, activity_lag_4, temperature_lag_4,
       hr - hr_lag_4 AS hr_change, act - activity_lag_4 AS activity_change, temperature - temperature_lag_4 AS temperature_change,
       CASE WHEN COALESCE(hr_std_12, 1) <> 0 THEN (hr - hr_mean_12) / COALESCE(hr_std_12, 1) END AS hr_zscore,
       CASE WHEN COALESCE(activity_mean_12, 1) <> 0 THEN act / COALESCE(activity_mean_12, 1) END AS activity_ratio
FROM w
