-- Daily livestock health mart over the 90 days before 2024-04-01 (reference for livestock_health_elt).
WITH r AS (
  SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, e.farm_id,
         json_extract_string(e.entity_metadata, '$.species') AS species,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS DECIMAL(20,6)) AS hr,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS DECIMAL(20,6)) AS act,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.rumination_time') AS DOUBLE) AS DECIMAL(20,6)) AS rum,
         CAST(t.temperature AS DECIMAL(20,6)) AS temp, CAST(t.data_quality_score AS DECIMAL(20,6)) AS q, t.is_anomaly
  FROM telemetry t JOIN entities e ON t.entity_id = e.id
  WHERE e.entity_type = 'livestock' AND e.is_active AND t.data_quality_score >= 0.8
    AND t."timestamp" >= TIMESTAMPTZ '2024-01-02 00:00:00+00' AND t."timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
g AS (
  SELECT entity_id, date, farm_id, species, COUNT(*) AS n, AVG(hr) AS h, AVG(temp) AS t, AVG(act) AS a, SUM(rum) AS r,
         AVG(q) AS q, COUNT(*) FILTER (WHERE is_anomaly) AS k
  FROM r GROUP BY entity_id, date, farm_id, species),
s AS (
  SELECT *,
    CASE WHEN species = 'cattle' THEN (CASE WHEN h IS NULL THEN 0.5 WHEN h BETWEEN 48 AND 84 THEN 1.0 WHEN h BETWEEN 40 AND 96 THEN 0.7 ELSE 0.3 END)
         WHEN species = 'sheep' THEN (CASE WHEN h IS NULL THEN 0.5 WHEN h BETWEEN 70 AND 120 THEN 1.0 WHEN h BETWEEN 60 AND 140 THEN 0.7 ELSE 0.3 END)
         ELSE 0.5 END AS hs,
    CASE WHEN species = 'cattle' THEN (CASE WHEN t IS NULL THEN 0.5 WHEN t BETWEEN 37.5 AND 39.5 THEN 1.0 WHEN t BETWEEN 36.5 AND 40.5 THEN 0.7 ELSE 0.3 END)
         WHEN species = 'sheep' THEN (CASE WHEN t IS NULL THEN 0.5 WHEN t BETWEEN 38.5 AND 40 THEN 1.0 WHEN t BETWEEN 37.5 AND 41 THEN 0.7 ELSE 0.3 END)
         ELSE 0.5 END AS ts,
    CASE WHEN a IS NULL THEN 0.5 WHEN a / 10 BETWEEN 0.3 AND 0.9 THEN 1.0 WHEN a / 10 BETWEEN 0.1 AND 1 THEN 0.7 ELSE 0.3 END AS acs,
    CASE WHEN species IS NULL THEN 0.5
         WHEN species = 'cattle' THEN (CASE WHEN r IS NULL THEN 0.5 WHEN r BETWEEN 300 AND 600 THEN 1.0 WHEN r BETWEEN 180 AND 720 THEN 0.7 ELSE 0.3 END)
         WHEN species IN ('sheep', 'goat') THEN (CASE WHEN r IS NULL THEN 0.5 WHEN r BETWEEN 240 AND 480 THEN 1.0 WHEN r BETWEEN 120 AND 600 THEN 0.7 ELSE 0.3 END)
         ELSE 1.0 END AS rs,
    CASE WHEN q >= 0.9 THEN 1.0 WHEN q >= 0.7 THEN 0.9 WHEN q >= 0.5 THEN 0.7 ELSE 0.5 END AS qf,
    CASE WHEN k * 100 <= n * 5 THEN 1.0 WHEN k * 100 <= n * 15 THEN 0.8 WHEN k * 100 <= n * 30 THEN 0.6 ELSE 0.4 END AS af
  FROM g),
f AS (SELECT *, (0.25 * hs + 0.25 * ts + 0.2 * acs + 0.2 * rs + 0.1) * qf * af AS score FROM s)
SELECT entity_id, date, farm_id, species, n AS reading_count, CAST(h AS DOUBLE) AS avg_heart_rate,
       CAST(t AS DOUBLE) AS avg_temperature, CAST(a AS DOUBLE) AS avg_activity, CAST(r AS DOUBLE) AS total_rumination,
       CAST(q AS DOUBLE) AS avg_quality, k AS anomaly_count,
       CAST(ROUND(CAST(k AS DECIMAL(20,6)) * 100 / n, 2) AS DOUBLE) AS anomaly_pct,
       CAST(ROUND(score, 4) AS DOUBLE) AS health_score,
       CASE WHEN score >= 0.9 THEN 'healthy' WHEN score >= 0.7 THEN 'monitoring' WHEN score >= 0.5 THEN 'concern' ELSE 'alert' END AS health_status
FROM f
