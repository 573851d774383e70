-- Hourly herd activity joined with hourly farm weather (reference for join_hourly_weather).
WITH herd AS (
  SELECT e.farm_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, CAST(hour(timezone('UTC', t."timestamp")) AS INTEGER) AS hour,
         AVG(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE)) AS avg_activity,
         AVG(TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE)) AS avg_heart_rate,
         AVG(t.temperature) AS avg_body_temperature, COUNT(*) AS active_animals
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock'
  GROUP BY 1, 2, 3),
wx AS (
  SELECT farm_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
         AVG(temperature_celsius) AS avg_temperature, AVG(humidity_percent) AS avg_humidity,
         AVG(wind_speed_kmh) AS avg_wind_speed, SUM(precipitation_mm) AS total_precipitation
  FROM weather GROUP BY 1, 2, 3)
SELECT herd.*, wx.avg_temperature, wx.avg_humidity, wx.avg_wind_speed, wx.total_precipitation
FROM herd JOIN wx USING (farm_id, date, hour)
