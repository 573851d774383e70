-- Table-level expectations t1-t6 as of 2024-04-01 (reference for check_table).
WITH cols AS (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) AS names,
                     MAX(CASE WHEN column_name = 'timestamp' THEN data_type END) AS ts_type
              FROM information_schema.columns WHERE table_name = 'telemetry'),
t AS (SELECT AVG(data_quality_score) AS q, MAX("timestamp") AS newest FROM telemetry),
k AS (SELECT COALESCE(SUM(c), 0) AS r FROM (SELECT COUNT(*) AS c FROM telemetry GROUP BY "timestamp", sensor_id, entity_id) WHERE c > 1),
e AS (SELECT COALESCE(SUM(c), 0) AS r FROM (SELECT COUNT(*) AS c FROM entities GROUP BY id) WHERE c > 1)
SELECT 't1' AS rule_id, CAST(NULL AS DOUBLE) AS observed,
       names = 'timestamp,sensor_id,entity_id,metrics,location,temperature,battery_level,signal_strength,data_quality_score,is_anomaly' AS success FROM cols
UNION ALL SELECT 't2', NULL, ts_type LIKE 'TIMESTAMP%' FROM cols
UNION ALL SELECT 't3', q, COALESCE(q BETWEEN 0.7 AND 1, false) FROM t
UNION ALL SELECT 't4', epoch_us(newest) / 1e6,
  COALESCE(newest BETWEEN TIMESTAMPTZ '2024-03-31 23:30:00+00' AND TIMESTAMPTZ '2024-04-01 00:05:00+00', false) FROM t
UNION ALL SELECT 't5', CAST(r AS DOUBLE), r = 0 FROM k
UNION ALL SELECT 't6', CAST(r AS DOUBLE), r = 0 FROM e
