-- Periods of at least five minutes past the 5xx-ratio or p95 thresholds (reference for sustained_breaches).
WITH s AS (SELECT range AS off FROM range(0, 300000000, 30000000)),
w AS (
  SELECT (epoch_us(logged_at) // 30000000) * 30000000 - s.off AS ws, status_code, process_time_ms
  FROM api_requests, s),
r AS (SELECT ws, status_code, process_time_ms,
             ROW_NUMBER() OVER (PARTITION BY ws ORDER BY process_time_ms) - 1 AS pos, COUNT(*) OVER (PARTITION BY ws) AS n FROM w),
g AS (SELECT ws, MAX(n) AS n, COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors,
             MAX(process_time_ms) FILTER (WHERE pos = LEAST(FLOOR(n * 0.95), n - 1)) AS p95 FROM r GROUP BY ws),
b AS (SELECT 'error_ratio' AS metric, ws, errors / n AS v FROM g WHERE errors / n > 0.05
      UNION ALL SELECT 'p95_latency', ws, p95 FROM g WHERE p95 > 500),
i AS (SELECT *, ws // 30000000 - ROW_NUMBER() OVER (PARTITION BY metric ORDER BY ws) AS island FROM b)
SELECT metric, make_timestamp(MIN(ws)) AS period_start, make_timestamp(MAX(ws) + 30000000) AS period_end,
       COUNT(*) AS windows, MAX(v) AS peak
FROM i GROUP BY metric, island HAVING COUNT(*) >= 10
