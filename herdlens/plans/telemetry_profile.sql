-- Telemetry profile as of the end of 2024-03-31 (reference for table_profile).
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT entity_id) AS distinct_entities,
       timezone('UTC', MIN("timestamp")) AS earliest, timezone('UTC', MAX("timestamp")) AS latest,
       COUNT(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00') AS today_rows,
       AVG(data_quality_score) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00') AS today_avg_quality,
       COUNT(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00' AND data_quality_score < 0.7) AS today_low_quality,
       COUNT(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00' AND is_anomaly) AS today_anomalies,
       COUNT(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2024-03-31 22:59:59.999999+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00') AS hour_rows,
       COUNT(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2024-03-31 22:59:59.999999+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00' AND is_anomaly) AS hour_anomalies
FROM telemetry
