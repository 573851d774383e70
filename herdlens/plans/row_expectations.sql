-- Row-level expectations r1-r12 (reference for check_rows).
WITH t AS (SELECT *, json_extract_string(metrics, '$.heart_rate') AS hr, json_extract_string(metrics, '$.activity_level') AS act,
                  json_extract_string(metrics, '$.step_count') AS steps FROM telemetry),
tc AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE sensor_id IS NULL) AS r1,
  COUNT(*) FILTER (WHERE temperature < -10 OR temperature > 50) AS r2,
  COUNT(*) FILTER (WHERE battery_level < 0 OR battery_level > 100) AS r3,
  COUNT(*) FILTER (WHERE signal_strength < -120 OR signal_strength > -30) AS r4,
  COUNT(*) FILTER (WHERE data_quality_score < 0 OR data_quality_score > 1) AS r5,
  COUNT(*) FILTER (WHERE hr IS NOT NULL AND (TRY_CAST(hr AS DOUBLE) IS NULL OR isnan(TRY_CAST(hr AS DOUBLE)) OR TRY_CAST(hr AS DOUBLE) NOT BETWEEN 40 AND 200)) AS r6,
  COUNT(*) FILTER (WHERE act IS NOT NULL AND (TRY_CAST(act AS DOUBLE) IS NULL OR isnan(TRY_CAST(act AS DOUBLE)) OR TRY_CAST(act AS DOUBLE) NOT BETWEEN 0 AND 10)) AS r7,
  COUNT(*) FILTER (WHERE steps IS NOT NULL AND (TRY_CAST(steps AS DOUBLE) IS NULL OR isnan(TRY_CAST(steps AS DOUBLE)) OR TRY_CAST(steps AS DOUBLE) NOT BETWEEN 0 AND 50000)) AS r8
  FROM t),
ec AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE entity_type NOT IN ('livestock', 'aquaculture', 'equipment')) AS r9,
  COUNT(*) FILTER (WHERE NOT regexp_full_match(farm_id, 'FARM_[A-Z0-9]{6,12}')) AS r10 FROM entities),
ac AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE severity NOT IN ('low', 'medium', 'high', 'critical')) AS r11,
  COUNT(*) FILTER (WHERE resolved_at < alert_timestamp) AS r12 FROM health_alerts)
SELECT rule_id, table_name, rows_checked, rows_failed, rows_failed = 0 AS success FROM (
  SELECT 'r1' AS rule_id, 'telemetry' AS table_name, n AS rows_checked, r1 AS rows_failed FROM tc
  UNION ALL SELECT 'r2', 'telemetry', n, r2 FROM tc UNION ALL SELECT 'r3', 'telemetry', n, r3 FROM tc
  UNION ALL SELECT 'r4', 'telemetry', n, r4 FROM tc UNION ALL SELECT 'r5', 'telemetry', n, r5 FROM tc
  UNION ALL SELECT 'r6', 'telemetry', n, r6 FROM tc UNION ALL SELECT 'r7', 'telemetry', n, r7 FROM tc
  UNION ALL SELECT 'r8', 'telemetry', n, r8 FROM tc UNION ALL SELECT 'r9', 'entities', n, r9 FROM ec
  UNION ALL SELECT 'r10', 'entities', n, r10 FROM ec UNION ALL SELECT 'r11', 'health_alerts', n, r11 FROM ac
  UNION ALL SELECT 'r12', 'health_alerts', n, r12 FROM ac)
