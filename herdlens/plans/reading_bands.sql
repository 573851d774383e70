-- Age, weight, signal and battery bands of every reading (reference for category_features).
WITH j AS (SELECT t."timestamp", t.sensor_id, t.entity_id, t.signal_strength AS s, t.battery_level AS b,
                  TRY_CAST(json_extract_string(e.entity_metadata, '$.age_months') AS DOUBLE) AS age,
                  TRY_CAST(json_extract_string(e.entity_metadata, '$.weight_kg') AS DOUBLE) AS w
           FROM telemetry t JOIN entities e ON t.entity_id = e.id)
SELECT timezone('UTC', "timestamp") AS "timestamp", sensor_id, entity_id,
  CASE WHEN age < 6 THEN 'young' WHEN age < 24 THEN 'adult' ELSE 'mature' END AS age_group,
  CASE WHEN w < 200 THEN 'light' WHEN w < 500 THEN 'medium' ELSE 'heavy' END AS weight_category,
  CASE WHEN s > -70 THEN 'excellent' WHEN s > -85 THEN 'good' WHEN s > -100 THEN 'fair' ELSE 'poor' END AS signal_quality,
  CASE WHEN b > 80 THEN 'high' WHEN b > 50 THEN 'medium' WHEN b > 20 THEN 'low' ELSE 'critical' END AS battery_status
FROM j
