-- Per animal-day vital grades, health score and status (reference for assess_vitals).
WITH r AS (
  SELECT t.entity_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS date,
         TRY_CAST(json_extract_string(t.metrics, '$.heart_rate') AS DOUBLE) AS hr,
         TRY_CAST(json_extract_string(t.metrics, '$.activity_level') AS DOUBLE) AS act,
         TRY_CAST(json_extract_string(t.metrics, '$.rumination_time') AS DOUBLE) AS rum,
         TRY_CAST(json_extract_string(t.metrics, '$.body_temperature') AS DOUBLE) AS bt, t.temperature,
         lower(json_extract_string(e.entity_metadata, '$.species')) AS sp
  FROM telemetry t JOIN entities e ON t.entity_id = e.id WHERE e.entity_type = 'livestock'),
d AS (SELECT entity_id, date, CASE WHEN any_value(sp) IN ('cattle', 'sheep', 'goat', 'pig') THEN any_value(sp) ELSE 'cattle' END AS s,
             AVG(hr) AS h, COALESCE(AVG(temperature), AVG(bt)) AS t, AVG(act) / 10 AS a, SUM(rum) AS ru
      FROM r GROUP BY entity_id, date),
g AS (
  SELECT *,
    CASE s WHEN 'cattle' THEN 48 WHEN 'sheep' THEN 70 WHEN 'goat' THEN 70 ELSE 60 END AS hl,
    CASE s WHEN 'cattle' THEN 84 WHEN 'sheep' THEN 120 WHEN 'goat' THEN 120 ELSE 100 END AS hh,
    CASE s WHEN 'cattle' THEN 37.5 WHEN 'sheep' THEN 38.5 WHEN 'goat' THEN 38.5 ELSE 38 END AS tl,
    CASE s WHEN 'cattle' THEN 39.5 WHEN 'sheep' THEN 40 WHEN 'goat' THEN 40.5 ELSE 39.5 END AS th,
    CASE s WHEN 'cattle' THEN 0.2 WHEN 'pig' THEN 0.2 ELSE 0.3 END AS al,
    CASE s WHEN 'cattle' THEN 300 WHEN 'pig' THEN NULL ELSE 240 END AS rl,
    CASE s WHEN 'cattle' THEN 600 WHEN 'pig' THEN NULL ELSE 480 END AS rh
  FROM d),
v AS (
  SELECT entity_id, date, s,
    CASE WHEN h IS NULL THEN NULL WHEN h BETWEEN hl AND hh THEN 'normal' WHEN h <= 0.8 * hl OR h >= 1.2 * hh THEN 'critical' WHEN h < hl THEN 'low' ELSE 'high' END AS hs,
    CASE WHEN t IS NULL THEN NULL WHEN t BETWEEN tl AND th THEN 'normal' WHEN t <= tl - 1 OR t >= th + 1 THEN 'critical' WHEN t < tl THEN 'low' ELSE 'high' END AS ts,
    CASE WHEN a IS NULL THEN NULL WHEN a BETWEEN al AND 1 THEN 'normal' WHEN a < al THEN 'low' ELSE 'high' END AS asv,
    CASE WHEN ru IS NULL OR rl IS NULL THEN NULL WHEN ru BETWEEN rl AND rh THEN 'normal' WHEN ru < rl THEN 'low' ELSE 'high' END AS rs
  FROM g),
f AS (
  SELECT *, CAST(CASE hs WHEN 'critical' THEN 0.3 WHEN 'low' THEN 0.7 WHEN 'high' THEN 0.7 ELSE 1 END AS DECIMAL(10,4))
          * CAST(CASE ts WHEN 'critical' THEN 0.2 WHEN 'low' THEN 0.6 WHEN 'high' THEN 0.6 ELSE 1 END AS DECIMAL(10,4))
          * CAST(CASE asv WHEN 'low' THEN 0.8 WHEN 'high' THEN 0.9 ELSE 1 END AS DECIMAL(10,4))
          * CAST(CASE rs WHEN 'low' THEN 0.7 WHEN 'high' THEN 0.9 ELSE 1 END AS DECIMAL(10,4)) AS score
  FROM v)
SELECT entity_id, date, s AS species_used, hs AS heart_severity, ts AS temperature_severity, asv AS activity_severity,
       rs AS rumination_severity, CAST(score AS DOUBLE) AS health_score,
       CASE WHEN score >= 0.9 THEN 'healthy' WHEN score >= 0.7 THEN 'monitoring' WHEN score >= 0.5 THEN 'concern'
            WHEN score >= 0.3 THEN 'alert' ELSE 'critical' END AS health_status
FROM f
