-- Daily behaviour scores from hourly activity (reference for batch_behavior_analytics).
WITH r AS (
  SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, hour(timezone('UTC', t."timestamp")) AS hr,
         TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS act,
         TRY_CAST(json_extract_string(t.metrics, '$.step_count') AS DOUBLE) AS steps
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock'),
h AS (SELECT entity_id, date, hr, AVG(act) AS a, SUM(steps) AS steps FROM r GROUP BY ALL),
d AS (SELECT entity_id, date, COUNT(*) FILTER (WHERE a > 7) AS feeding_hours, COUNT(*) FILTER (WHERE a < 2) AS resting_hours,
             MAX(a) AS peak_activity, MIN(a) AS min_activity, CAST(SUM(steps) AS BIGINT) AS total_steps,
             STDDEV_SAMP(a) AS activity_stddev
      FROM h WHERE a IS NOT NULL GROUP BY ALL),
s AS (SELECT *, 0.4 * (CASE WHEN activity_stddev < 2 THEN 1 WHEN activity_stddev < 3 THEN 0.8 ELSE 0.6 END)
              + 0.3 * (CASE WHEN total_steps >= 5000 THEN 1 WHEN total_steps >= 3000 THEN 0.8 WHEN total_steps >= 1000 THEN 0.6 ELSE 0.3 END)
              + 0.3 * (CASE WHEN resting_hours BETWEEN 6 AND 10 THEN 1 WHEN resting_hours BETWEEN 4 AND 12 THEN 0.8 ELSE 0.5 END) AS sc
      FROM d)
SELECT entity_id, date, feeding_hours, resting_hours, peak_activity, min_activity, total_steps, activity_stddev,
       CAST(sc AS DOUBLE) AS behavior_score,
       CASE WHEN sc >= 0.8 THEN 'normal' WHEN sc >= 0.6 THEN 'minor_concern' WHEN sc >= 0.4 THEN 'moderate_concern' ELSE 'significant_concern' END AS behavior_status,
       (sc < 0.4 OR COALESCE(total_steps < 500, false) OR COALESCE(peak_activity < 1, false)) AS is_anomaly
FROM s
