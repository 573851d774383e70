-- Quality, long-run and reliability alerts as of 2024-04-01 (reference for job_run_alerts).
WITH t AS (SELECT *, TRY_CAST(json_extract_string(processing_flags, '$.ingested_at') AS TIMESTAMPTZ) AS arr,
                  TRY_CAST(regexp_extract(location, '^POINT\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', 1) AS DOUBLE) AS lon,
                  TRY_CAST(regexp_extract(location, '^POINT\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$', 2) AS DOUBLE) AS lat
           FROM telemetry),
ranked AS (SELECT RANK() OVER (PARTITION BY entity_id ORDER BY arr, "timestamp", sensor_id)
                = RANK() OVER (PARTITION BY entity_id ORDER BY "timestamp", sensor_id, arr) AS ok FROM t WHERE arr IS NOT NULL),
a AS (SELECT COUNT(*) AS n,
  COUNT("timestamp") + COUNT(sensor_id) + COUNT(entity_id) + COUNT(metrics) + COUNT(location) + COUNT(temperature)
    + COUNT(battery_level) + COUNT(signal_strength) + COUNT(data_quality_score) + COUNT(is_anomaly) + COUNT(processing_flags) AS cells,
  COUNT(*) FILTER (WHERE temperature BETWEEN -10 AND 50) AS a1, COUNT(*) FILTER (WHERE battery_level BETWEEN 0 AND 100) AS a2,
  COUNT(*) FILTER (WHERE lat BETWEEN -90 AND 90) AS a3, COUNT(*) FILTER (WHERE lon BETWEEN -180 AND 180) AS a4,
  COUNT(*) FILTER (WHERE TIMESTAMPTZ '2024-04-01 00:00:00+00' - "timestamp" <= INTERVAL 30 MINUTE) AS fresh,
  COUNT("timestamp") AS v1, COUNT(sensor_id) AS v2, COUNT(entity_id) AS v3,
  COUNT(*) FILTER (WHERE "timestamp" IS NULL OR sensor_id IS NULL OR entity_id IS NULL) AS null_keys FROM t),
d AS (SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT "timestamp", sensor_id, entity_id, metrics, location, temperature,
        battery_level, signal_strength, data_quality_score, is_anomaly, processing_flags FROM telemetry)),
o AS (SELECT COUNT(*) FILTER (WHERE ok) AS ok FROM ranked),
s AS (SELECT n, CAST(cells AS DOUBLE) / (n * 11) AS completeness,
             (CAST(a1 AS DOUBLE) / n + a2 / n + a3 / n + a4 / n) / 4 AS accuracy,
             1 - CAST(distinct_rows AS DOUBLE) / n AS dup, CAST(ok AS DOUBLE) / n AS inorder, CAST(fresh AS DOUBLE) / n AS timeliness,
             (CAST(v1 AS DOUBLE) / n + v2 / n + v3 / n + 1) / 4 AS validity, null_keys FROM a, d, o),
sc AS (SELECT 0.25 * completeness + 0.2 * accuracy + 0.2 * ((1 - dup) + inorder) / 2 + 0.15 * timeliness + 0.2 * validity AS score FROM s),
day AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE lower(status) = 'success') AS ok FROM job_runs
        WHERE start_time >= TIMESTAMPTZ '2024-03-31 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-04-01 00:00:00+00')
SELECT 'data_quality' AS kind, 'telemetry' AS subject, CASE WHEN score < 0.7 THEN 'high' ELSE 'medium' END AS severity, score AS value
FROM sc WHERE score < 0.85
UNION ALL
SELECT 'long_run', execution_id, 'high', (epoch_us(end_time) - epoch_us(start_time)) / 6e7 FROM job_runs
WHERE end_time IS NOT NULL AND (epoch_us(end_time) - epoch_us(start_time)) / 6e7 > 60
UNION ALL
SELECT 'advice', 'improve_data_quality', NULL, score FROM sc WHERE score < 0.9
UNION ALL
SELECT 'advice', 'improve_job_reliability', NULL, CAST(ok AS DOUBLE) / n FROM day WHERE n > 0 AND CAST(ok AS DOUBLE) / n < 0.95
