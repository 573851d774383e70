-- Fifteen-minute per-entity rollup of all telemetry, buckets aligned to the epoch (reference for rollup_15min).
SELECT entity_id, make_timestamp(epoch_us("timestamp") // 900000000 * 900000000) AS bucket, COUNT(*) AS reading_count,
       AVG(temperature) AS avg_temperature, MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       AVG(battery_level) AS avg_battery, AVG(data_quality_score) AS avg_quality
FROM telemetry GROUP BY entity_id, epoch_us("timestamp") // 900000000
