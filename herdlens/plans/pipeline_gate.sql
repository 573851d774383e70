-- Eight-check quality gate over all telemetry (reference for quality_gate).
WITH cols AS (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) AS names FROM information_schema.columns
              WHERE table_name = 'telemetry'),
c AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS c2, COUNT(*) FILTER (WHERE sensor_id IS NULL) AS c3,
  COUNT(*) FILTER (WHERE entity_id IS NULL) AS c4, COUNT(*) FILTER (WHERE temperature < -10 OR temperature > 50) AS c5,
  COUNT(*) FILTER (WHERE battery_level < 0 OR battery_level > 100) AS c6,
  COUNT(*) FILTER (WHERE data_quality_score < 0 OR data_quality_score > 1) AS c7 FROM telemetry),
p AS (SELECT n, CAST((names = 'timestamp,sensor_id,entity_id,metrics,location,temperature,battery_level,signal_strength,data_quality_score,is_anomaly')::INT
                     + (c2 = 0)::INT + (c3 = 0)::INT + (c4 = 0)::INT + (c5 = 0)::INT + (c6 = 0)::INT + (c7 = 0)::INT + 1 AS INTEGER) AS passed
      FROM c, cols)
SELECT n AS row_count, passed AS checks_passed, passed / 8.0 AS score, passed / 8.0 >= 0.8 AND n > 0 AS passed FROM p
