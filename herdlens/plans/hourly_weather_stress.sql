-- Hourly heat and cold stress, comfort and activity responses per farm (reference for weather_stress).
WITH herd AS (
  SELECT e.farm_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, CAST(hour(timezone('UTC', t."timestamp")) AS INTEGER) AS hour,
         AVG(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE)) AS act
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock' GROUP BY ALL),
wx AS (
  SELECT farm_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
         AVG(temperature_celsius) AS t, AVG(humidity_percent) AS hum, AVG(wind_speed_kmh) AS wind, SUM(precipitation_mm) AS rain
  FROM weather GROUP BY ALL)
SELECT farm_id, date, hour,
  COALESCE(CASE WHEN t > 25 THEN (t - 25) * hum / 100 ELSE 0 END, 0) AS heat_stress,
  COALESCE(CASE WHEN t < 5 THEN (5 - t) * wind / 10 ELSE 0 END, 0) AS cold_stress,
  CASE WHEN t BETWEEN 15 AND 25 AND hum <= 70 AND wind <= 20 THEN 1.0 WHEN t BETWEEN 10 AND 30 AND hum <= 80 THEN 0.8 ELSE 0.5 END AS comfort,
  CASE WHEN t > 30 THEN (CASE WHEN act < 3 THEN 'heat_reduced_activity' ELSE 'heat_tolerant' END)
       WHEN t < 0 THEN (CASE WHEN act < 2 THEN 'cold_reduced_activity' ELSE 'cold_tolerant' END)
       ELSE 'normal_activity' END AS temperature_response,
  CASE WHEN rain > 5 THEN (CASE WHEN act < 2 THEN 'rain_avoidance' ELSE 'rain_tolerant' END) ELSE 'no_precipitation_impact' END AS precipitation_response
FROM wx JOIN herd USING (farm_id, date, hour)
