-- Least-squares trend of each animal's last week of batch health scores (reference for health_regression_trend).
WITH r AS (
  SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date,
         json_extract_string(e.entity_metadata, '$.species') AS species,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS DECIMAL(20,6)) AS hr,
         CAST(TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS DECIMAL(20,6)) AS act,
         CAST(t.temperature AS DECIMAL(20,6)) AS temp, CAST(t.data_quality_score AS DECIMAL(20,6)) AS q
  FROM telemetry t JOIN entities e ON t.entity_id = e.id
  WHERE e.entity_type = 'livestock' AND t."timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
    AND t."timestamp" < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
g AS (SELECT entity_id, date, any_value(species) AS species, AVG(hr) AS h, AVG(act) AS a, AVG(temp) AS t, AVG(q) AS q FROM r GROUP BY entity_id, date),
s AS (SELECT entity_id, date, CAST(
          0.3 * (CASE WHEN species = 'cattle' THEN (CASE WHEN h BETWEEN 60 AND 80 THEN 1 WHEN h BETWEEN 50 AND 90 THEN 0.8 ELSE 0.5 END)
                      WHEN species = 'sheep' THEN (CASE WHEN h BETWEEN 70 AND 90 THEN 1 WHEN h BETWEEN 60 AND 100 THEN 0.8 ELSE 0.5 END) ELSE 0.7 END)
        + 0.3 * (CASE WHEN a >= 5 THEN 1 WHEN a >= 3 THEN 0.8 WHEN a >= 1 THEN 0.6 ELSE 0.3 END)
        + 0.2 * (CASE WHEN t BETWEEN 38 AND 39.5 THEN 1 WHEN t BETWEEN 37 AND 40 THEN 0.8 ELSE 0.5 END)
        + 0.2 * COALESCE(q, 0) AS DOUBLE) AS y FROM g),
k AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY entity_id ORDER BY date) - 1 AS x
      FROM s JOIN (SELECT entity_id, MAX(date) AS last FROM s GROUP BY entity_id) m USING (entity_id)
      WHERE date >= last - INTERVAL 7 DAY),
f AS (SELECT entity_id, COUNT(*) AS n, arg_max(y, date) AS last_score, AVG(y) AS mean_score,
             REGR_SLOPE(y, x) AS slope, REGR_R2(y, x) AS r2, MIN(y) AS lo, MAX(y) AS hi FROM k GROUP BY entity_id)
SELECT entity_id, n, last_score, mean_score, CASE WHEN n >= 2 THEN slope END AS slope,
       CASE WHEN n < 2 THEN NULL WHEN lo = hi THEN 0.0 ELSE r2 END AS r_squared,
       CASE WHEN n < 2 THEN 'insufficient_data' WHEN abs(slope) < 0.01 THEN 'stable' WHEN slope > 0 THEN 'improving' ELSE 'declining' END AS trend
FROM f
