-- Number of alerts of 2024-03-11 to 2024-03-17 exported as JSON lines (reference for export_range).
SELECT COUNT(*) AS record_count, 'json' AS format FROM health_alerts
WHERE alert_timestamp >= TIMESTAMPTZ '2024-03-11 00:00:00+00' AND alert_timestamp < TIMESTAMPTZ '2024-03-18 00:00:00+00'
