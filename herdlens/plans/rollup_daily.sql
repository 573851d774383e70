-- Daily per-entity rollup of all telemetry (reference for rollup_daily).
SELECT entity_id, date_trunc('day', timezone('UTC', "timestamp")) AS bucket, COUNT(*) AS reading_count,
       AVG(temperature) AS avg_temperature, MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       AVG(battery_level) AS avg_battery, COUNT(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM telemetry GROUP BY entity_id, date_trunc('day', timezone('UTC', "timestamp"))
