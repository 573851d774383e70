-- Day partitions older than seven days before 2024-04-01 and their row counts (reference for compact_partitions).
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, COUNT(*) AS row_count FROM telemetry
WHERE CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2024-03-25' GROUP BY 1
