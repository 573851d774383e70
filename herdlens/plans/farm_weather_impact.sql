-- Daily farm weather impact with advice (reference for batch_weather_impact).
WITH herd AS (
  SELECT e.farm_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, hour(timezone('UTC', t."timestamp")) AS hr,
         AVG(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE)) AS act
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock' GROUP BY ALL),
wx AS (
  SELECT farm_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, hour(timezone('UTC', "timestamp")) AS hr,
         AVG(temperature_celsius) AS t, AVG(humidity_percent) AS hum, AVG(wind_speed_kmh) AS wind, SUM(precipitation_mm) AS rain
  FROM weather GROUP BY ALL),
hours AS (
  SELECT wx.*, herd.act,
         COALESCE(CASE WHEN t > 25 THEN (t - 25) * hum / 100 ELSE 0 END, 0) AS heat,
         COALESCE(CASE WHEN t < 5 THEN (5 - t) * wind / 10 ELSE 0 END, 0) AS cold,
         CASE WHEN t BETWEEN 15 AND 25 AND hum <= 70 AND wind <= 20 THEN 1.0 WHEN t BETWEEN 10 AND 30 AND hum <= 80 THEN 0.8 ELSE 0.5 END AS comfort
  FROM wx JOIN herd USING (farm_id, date, hr)),
d AS (SELECT farm_id, date, AVG(heat) AS avg_heat_stress, AVG(cold) AS avg_cold_stress, AVG(comfort) AS avg_comfort,
             AVG(act) AS avg_activity, SUM(rain) AS total_precipitation, MAX(t) AS max_temperature, MIN(t) AS min_temperature
      FROM hours GROUP BY ALL)
SELECT *, CASE WHEN avg_heat_stress > 2 THEN 'provide_shade_and_water' WHEN avg_cold_stress > 2 THEN 'provide_shelter'
               WHEN total_precipitation > 20 THEN 'ensure_dry_areas' WHEN avg_comfort < 0.6 THEN 'monitor_animal_welfare'
               ELSE 'optimal_conditions' END AS advice
FROM d
