-- Cyclic calendar encodings of every reading (reference for calendar_features).
SELECT timezone('UTC', "timestamp") AS "timestamp", sensor_id, entity_id,
  sin(2 * 3.14159 * hour(timezone('UTC', "timestamp")) / 24) AS hour_sin,
  cos(2 * 3.14159 * hour(timezone('UTC', "timestamp")) / 24) AS hour_cos,
  sin(2 * 3.14159 * (dayofweek(timezone('UTC', "timestamp")) + 1) / 7) AS dow_sin,
  cos(2 * 3.14159 * (dayofweek(timezone('UTC', "timestamp")) + 1) / 7) AS dow_cos,
  CASE WHEN dayofweek(timezone('UTC', "timestamp")) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(timezone('UTC', "timestamp")) >= 22 OR hour(timezone('UTC', "timestamp")) <= 6 THEN 1 ELSE 0 END AS is_night
FROM telemetry
