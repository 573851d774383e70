-- Batch daily health scores with trend and 7-row moving average, March 4-31 2024 (reference for batch_health_analytics).
WITH r AS (
  SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date, e.farm_id,
         json_extract_string(e.entity_metadata, '$.species') AS species,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS DECIMAL(20,6)) AS hr,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS DECIMAL(20,6)) AS act,
         CAST(t.temperature AS DECIMAL(20,6)) AS temp, CAST(t.data_quality_score AS DECIMAL(20,6)) AS q
  FROM telemetry t JOIN entities e ON t.entity_id = e.id
  WHERE e.entity_type = 'livestock' AND t."timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
    AND t."timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
g AS (SELECT entity_id, date, farm_id, species, AVG(hr) AS h, AVG(act) AS a, AVG(temp) AS t, AVG(q) AS q
      FROM r GROUP BY ALL),
s AS (
  SELECT *, 0.3 * (CASE WHEN species = 'cattle' THEN (CASE WHEN h BETWEEN 60 AND 80 THEN 1 WHEN h BETWEEN 50 AND 90 THEN 0.8 ELSE 0.5 END)
                        WHEN species = 'sheep' THEN (CASE WHEN h BETWEEN 70 AND 90 THEN 1 WHEN h BETWEEN 60 AND 100 THEN 0.8 ELSE 0.5 END)
                        ELSE 0.7 END)
          + 0.3 * (CASE WHEN a >= 5 THEN 1 WHEN a >= 3 THEN 0.8 WHEN a >= 1 THEN 0.6 ELSE 0.3 END)
          + 0.2 * (CASE WHEN t BETWEEN 38 AND 39.5 THEN 1 WHEN t BETWEEN 37 AND 40 THEN 0.8 ELSE 0.5 END)
          + 0.2 * COALESCE(q, 0) AS score
  FROM g)
SELECT entity_id, date, farm_id, species, CAST(score AS DOUBLE) AS health_score,
       CASE WHEN score >= 0.8 THEN 'excellent' WHEN score >= 0.6 THEN 'good' WHEN score >= 0.4 THEN 'fair' ELSE 'poor' END AS health_status,
       CAST(LAG(score) OVER w AS DOUBLE) AS previous_score,
       CASE WHEN LAG(score) OVER w IS NULL THEN 'stable' WHEN score > LAG(score) OVER w + 0.1 THEN 'improving'
            WHEN score < LAG(score) OVER w - 0.1 THEN 'declining' ELSE 'stable' END AS trend,
       CAST(AVG(score) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg_7
FROM s WINDOW w AS (PARTITION BY entity_id ORDER BY date)
