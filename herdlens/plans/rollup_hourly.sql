-- Hourly per-entity rollup of all telemetry (reference for rollup_hourly).
SELECT entity_id, date_trunc('hour', timezone('UTC', "timestamp")) AS bucket, COUNT(*) AS reading_count,
       AVG(temperature) AS avg_temperature, MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       AVG(battery_level) AS avg_battery, AVG(data_quality_score) AS avg_quality
FROM telemetry GROUP BY entity_id, date_trunc('hour', timezone('UTC', "timestamp"))
