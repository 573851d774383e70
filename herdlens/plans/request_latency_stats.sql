-- Rank-based latency percentiles per request method (reference for latency_stats).
WITH r AS (
  SELECT method, process_time_ms AS v,
         ROW_NUMBER() OVER (PARTITION BY method ORDER BY process_time_ms) - 1 AS pos,
         COUNT(*) OVER (PARTITION BY method) AS n
  FROM api_requests)
SELECT method, MAX(n) AS n, AVG(v) AS mean_ms,
       MAX(v) FILTER (WHERE pos = LEAST(FLOOR(n * 0.5), n - 1)) AS p50_ms,
       MAX(v) FILTER (WHERE pos = LEAST(FLOOR(n * 0.95), n - 1)) AS p95_ms,
       MAX(v) FILTER (WHERE pos = LEAST(FLOOR(n * 0.99), n - 1)) AS p99_ms,
       CASE WHEN AVG(v) <> 0 THEN 1000.0 / AVG(v) END AS throughput_per_s
FROM r GROUP BY method
