-- Recent activity readings far from each animal's earlier baseline (reference for baseline_anomalies).
WITH r AS (
  SELECT t.entity_id, t."timestamp" AS ts, t.sensor_id, TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS a
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock'),
r2 AS (SELECT * FROM r WHERE a IS NOT NULL),
lt AS (SELECT entity_id, MAX(ts) AS latest, COUNT(*) AS n FROM r2 GROUP BY entity_id),
b AS (SELECT r2.entity_id, COUNT(*) AS nb, AVG(a) AS mu, STDDEV_SAMP(a) AS sd FROM r2 JOIN lt USING (entity_id)
      WHERE ts <= latest - INTERVAL 14 DAY AND n >= 14 GROUP BY r2.entity_id)
SELECT r2.entity_id, timezone('UTC', ts) AS "timestamp", sensor_id, a AS activity_level, mu AS baseline_mean, sd AS baseline_std,
       (a - mu) / sd AS z, CASE WHEN a > mu THEN 'high_activity' ELSE 'low_activity' END AS anomaly_type,
       CASE WHEN abs(a - mu) > 3 * sd THEN 'critical' ELSE 'moderate' END AS severity
FROM r2 JOIN lt USING (entity_id) JOIN b USING (entity_id)
WHERE nb >= 5 AND sd > 0 AND ts > latest - INTERVAL 14 DAY AND abs(a - mu) > 2 * sd
