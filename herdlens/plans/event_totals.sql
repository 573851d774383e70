-- Readings by entity and sensor type, alerts by severity and type, each with a total (reference for event_counts).
WITH r AS (SELECT t.entity_id AS g1, CAST(s.sensor_type_id AS VARCHAR) AS g2 FROM telemetry t JOIN sensors s ON t.sensor_id = s.id)
SELECT 'readings' AS source, g1 AS group_1, g2 AS group_2, false AS is_total, COUNT(*) AS event_count FROM r GROUP BY g1, g2
UNION ALL SELECT 'readings', NULL, NULL, true, COUNT(*) FROM r
UNION ALL SELECT 'alerts', severity, alert_type, false, COUNT(*) FROM health_alerts GROUP BY severity, alert_type
UNION ALL SELECT 'alerts', NULL, NULL, true, COUNT(*) FROM health_alerts
