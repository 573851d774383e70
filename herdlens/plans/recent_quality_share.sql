-- Last day's rows under and over the 0.7 quality threshold (reference for quality_threshold_report).
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE data_quality_score < 0.7) AS low_quality_rows,
       CAST(CASE WHEN COUNT(*) > 0 THEN ROUND(CAST(COUNT(*) FILTER (WHERE data_quality_score >= 0.7) AS DECIMAL(20,0)) * 100 / COUNT(*), 2) END AS DECIMAL(5,2)) AS quality_percentage,
       timezone('UTC', MAX("timestamp")) AS latest_data, timezone('UTC', MIN("timestamp")) AS oldest_data
FROM telemetry WHERE "timestamp" >= TIMESTAMPTZ '2024-03-31 00:00:00+00'
