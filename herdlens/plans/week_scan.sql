-- Telemetry of 2024-03-10 to 2024-03-16 with date, hour and day of week (reference for scan_date_range).
SELECT timezone('UTC', "timestamp") AS "timestamp", sensor_id, entity_id, metrics, location, temperature, battery_level,
       signal_strength, data_quality_score, is_anomaly, processing_flags,
       CAST(timezone('UTC', "timestamp") AS DATE) AS date, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week
FROM telemetry WHERE "timestamp" >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-17 00:00:00+00'
