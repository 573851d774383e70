-- Kept and dropped rows of the 90-day retention before 2024-04-01 (reference for apply_retention).
SELECT COUNT(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-01-02 00:00:00+00') AS kept_rows,
       COUNT(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2024-01-02 00:00:00+00') AS dropped_rows
FROM telemetry
