-- The hourly rollup stored at 2024-03-20, refreshed over 2024-03-18 00:00 to 13:00 on 2024-03-20 (reference for refresh_rollup).
WITH t AS (SELECT *, date_trunc('hour', timezone('UTC', "timestamp")) AS bucket,
                  TRY_CAST(json_extract_string(processing_flags, '$.ingested_at') AS TIMESTAMPTZ) AS arr FROM telemetry),
agg AS (SELECT entity_id, bucket, COUNT(*) AS reading_count, AVG(temperature) AS avg_temperature, MIN(temperature) AS min_temperature,
               MAX(temperature) AS max_temperature, AVG(battery_level) AS avg_battery, AVG(data_quality_score) AS avg_quality, known
        FROM (SELECT *, true AS known FROM t WHERE arr IS NULL OR arr < TIMESTAMPTZ '2024-03-20 00:00:00+00'
              UNION ALL SELECT *, false FROM t) GROUP BY entity_id, bucket, known)
SELECT entity_id, bucket, reading_count, avg_temperature, min_temperature, max_temperature, avg_battery, avg_quality FROM agg
WHERE (known AND NOT (bucket >= TIMESTAMP '2024-03-18 00:00:00' AND bucket < TIMESTAMP '2024-03-20 13:00:00'))
   OR (NOT known AND bucket >= TIMESTAMP '2024-03-18 00:00:00' AND bucket < TIMESTAMP '2024-03-20 13:00:00')
